-- uses: measured_flights
SELECT est_departure_airport AS src, arrival_airport_icao AS dst, count(*) AS weight
FROM measured_flights
WHERE src <> dst
GROUP BY ALL

-- uses: destined_flights
SELECT arrival_airport_icao, airport_name, iata_code, arrival_date, count(*) AS arrivals
FROM destined_flights
GROUP BY ALL

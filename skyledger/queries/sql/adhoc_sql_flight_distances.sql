-- uses: measured_flights
SELECT
    arrival_airport_icao,
    count(*) AS flights,
    sum(km) AS total_km,
    avg(km) AS mean_km,
    max(km) AS longest_km
FROM measured_flights
WHERE km IS NOT NULL
GROUP BY ALL

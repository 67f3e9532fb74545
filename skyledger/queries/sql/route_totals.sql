-- uses: known_origin_flights
SELECT * EXCLUDE (arrival_date, origin_municipality), count(*) AS flights
FROM known_origin_flights
GROUP BY ALL

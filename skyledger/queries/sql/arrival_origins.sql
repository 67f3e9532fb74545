-- uses: known_origin_flights
SELECT *, count(*) AS flights FROM known_origin_flights GROUP BY ALL

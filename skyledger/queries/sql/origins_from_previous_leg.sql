-- uses: chained_legs
SELECT icao24, arrival_airport_icao, first_seen, previous_airport AS inferred_origin, gap_seconds
FROM chained_legs
WHERE est_departure_airport IS NULL

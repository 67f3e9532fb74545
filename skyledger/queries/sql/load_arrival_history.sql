SELECT *
FROM arrival_history
QUALIFY row_number() OVER (
    PARTITION BY icao24, arrival_airport_icao, first_seen ORDER BY collected_at DESC
) = 1

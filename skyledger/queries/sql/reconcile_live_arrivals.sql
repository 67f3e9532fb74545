-- uses: load_arrival_history
WITH fetched AS (
    FROM live_arrivals
    QUALIFY row_number() OVER (
        PARTITION BY icao24, arrival_airport_icao, first_seen
        ORDER BY last_seen DESC NULLS LAST, est_departure_airport DESC NULLS LAST
    ) = 1
)
SELECT
    coalesce(h.icao24, f.icao24) AS icao24,
    coalesce(h.arrival_airport_icao, f.arrival_airport_icao) AS arrival_airport_icao,
    coalesce(h.first_seen, f.first_seen) AS first_seen,
    CASE
        WHEN h.arrival_airport_icao IS NULL THEN 'live_only'
        WHEN f.arrival_airport_icao IS NULL THEN if(h.last_seen >= 1771977600, 'history_only', NULL)
        WHEN h.last_seen IS DISTINCT FROM f.last_seen THEN 'conflict'
        WHEN h.est_departure_airport IS DISTINCT FROM f.est_departure_airport THEN 'conflict'
    END AS finding,
    h.last_seen AS stored_last_seen,
    f.last_seen AS live_last_seen,
    h.est_departure_airport AS stored_origin,
    f.est_departure_airport AS live_origin
FROM load_arrival_history h
FULL JOIN fetched f
    ON h.icao24 IS NOT DISTINCT FROM f.icao24
    AND h.arrival_airport_icao = f.arrival_airport_icao
    AND h.first_seen IS NOT DISTINCT FROM f.first_seen
WHERE finding IS NOT NULL

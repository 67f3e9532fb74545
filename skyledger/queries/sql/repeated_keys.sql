WITH states AS (
    SELECT 'live_states' AS table_name, * FROM live_states
    UNION ALL BY NAME
    SELECT 'state_history' AS table_name, * EXCLUDE (collected_at) FROM state_history
),
arrivals AS (
    SELECT 'live_arrivals' AS table_name, * FROM live_arrivals
    UNION ALL BY NAME
    SELECT 'arrival_history' AS table_name, * EXCLUDE (collected_at) FROM arrival_history
)
SELECT table_name, copies, count(*) AS key_count, count(*) FILTER (forms > 1) AS conflicting_keys
FROM (
    SELECT table_name, count(*) AS copies, count(DISTINCT s) AS forms
    FROM states s
    WHERE icao24 IS NOT NULL AND snapshot_ts IS NOT NULL
    GROUP BY table_name, icao24, snapshot_ts
    UNION ALL
    SELECT table_name, count(*), count(DISTINCT a)
    FROM arrivals a
    WHERE icao24 IS NOT NULL AND arrival_airport_icao IS NOT NULL AND first_seen IS NOT NULL
    GROUP BY table_name, icao24, arrival_airport_icao, first_seen
)
GROUP BY ALL

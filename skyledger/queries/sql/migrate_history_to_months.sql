WITH records (dataset, collected_at, identity) AS (
    SELECT 'aircraft_states', collected_at, json_array(icao24, snapshot_ts) FROM state_history
    UNION ALL
    SELECT 'arrivals', collected_at, json_array(icao24, arrival_airport_icao, first_seen)
    FROM arrival_history
),
dated AS (
    SELECT
        *,
        strftime(make_timestamp(collected_at * 1000000), '%Y-%m') AS collected_month,
        max(collected_month) OVER (PARTITION BY dataset, identity) AS last_month
    FROM records
)
SELECT
    dataset,
    collected_month,
    count(*) AS rows_read,
    count(DISTINCT identity) AS rows_written,
    count(DISTINCT identity) FILTER (collected_month < last_month) AS rows_superseded
FROM dated
GROUP BY ALL

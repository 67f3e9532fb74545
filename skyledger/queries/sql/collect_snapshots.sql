-- uses: state_collections, arrival_collections
SELECT
    dataset,
    collected_month,
    count(DISTINCT identity) FILTER (was_stored) AS rows_before,
    count(*) FILTER (NOT was_stored) AS rows_incoming,
    count(DISTINCT identity) AS rows_after,
    rows_after - rows_before AS growth
FROM (
    SELECT 'aircraft_states', collected_month, was_stored, json_array(icao24, snapshot_ts)
    FROM state_collections
    UNION ALL
    SELECT 'arrivals', collected_month, was_stored,
        json_array(icao24, arrival_airport_icao, first_seen)
    FROM arrival_collections
) AS records (dataset, collected_month, was_stored, identity)
GROUP BY dataset, collected_month

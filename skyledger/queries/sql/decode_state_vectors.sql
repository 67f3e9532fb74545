WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM state_responses
    WHERE feed = 'primary' AND status < 400
),
vectors AS (
    SELECT
        response_id,
        run_id,
        coalesce(nullif(try_cast(document ->> '$.time' AS BIGINT), 0), fetched_at) AS snapshot_ts,
        unnest(json_extract(document, '$.states[*]')) AS v,
        generate_subscripts(json_extract(document, '$.states[*]'), 1) - 1 AS item_no
    FROM documents
)
SELECT
    response_id,
    item_no::INTEGER AS item_no,
    run_id,
    v ->> 0 AS icao24,
    v ->> 1 AS callsign,
    v ->> 2 AS origin_country,
    try_cast(v ->> 3 AS BIGINT) AS time_position,
    try_cast(v ->> 4 AS BIGINT) AS last_contact,
    try_cast(v ->> 5 AS DOUBLE) AS longitude,
    try_cast(v ->> 6 AS DOUBLE) AS latitude,
    try_cast(v ->> 7 AS DOUBLE) AS baro_altitude,
    try_cast(v ->> 8 AS BOOLEAN) AS on_ground,
    try_cast(v ->> 9 AS DOUBLE) AS velocity,
    try_cast(v ->> 10 AS DOUBLE) AS true_track,
    try_cast(v ->> 11 AS DOUBLE) AS vertical_rate,
    try_cast(v ->> 13 AS DOUBLE) AS geo_altitude,
    v ->> 14 AS squawk,
    try_cast(v ->> 15 AS BOOLEAN) AS spi,
    try_cast(v ->> 16 AS INTEGER) AS position_source,
    snapshot_ts,
    'primary' AS source
FROM vectors
WHERE json_type(v) = 'ARRAY'

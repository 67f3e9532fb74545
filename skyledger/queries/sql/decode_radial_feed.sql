WITH circles AS (
    SELECT
        *,
        CASE WHEN json_valid(body) THEN body::JSON END AS document,
        min(fetched_at) OVER (PARTITION BY run_id) AS snapshot_ts
    FROM state_responses
    WHERE feed = 'fallback'
),
sightings AS (
    SELECT
        run_id,
        snapshot_ts,
        request_seq,
        response_id,
        unnest(json_extract(document, '$.ac[*]')) AS ac,
        generate_subscripts(json_extract(document, '$.ac[*]'), 1) AS item_no
    FROM circles
    WHERE run_id NOT IN (
        SELECT run_id
        FROM circles
        WHERE (status < 400 AND json_type(document) = 'OBJECT') IS NOT TRUE
    )
)
SELECT
    run_id,
    ac ->> 'hex' AS icao24,
    coalesce(regexp_replace(ac ->> 'flight', '^\s+|\s+$', '', 'g'), '') AS callsign,
    NULL::VARCHAR AS origin_country,
    try_cast(ac ->> 'lon' AS DOUBLE) AS longitude,
    try_cast(ac ->> 'lat' AS DOUBLE) AS latitude,
    try_cast(replace(ac ->> 'alt_baro', 'ground', '0') AS DOUBLE) * 0.3048 AS baro_altitude,
    coalesce((ac ->> 'alt_baro') = 'ground', false) AS on_ground,
    try_cast(ac ->> 'gs' AS DOUBLE) * 0.514444 AS velocity,
    snapshot_ts,
    'fallback' AS source
FROM sightings
WHERE (ac ->> 'lat') IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, icao24 ORDER BY request_seq, response_id, item_no
) = 1

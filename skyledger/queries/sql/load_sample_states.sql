SELECT
    icao24,
    callsign,
    origin_country,
    try_cast(longitude AS DOUBLE) AS longitude,
    try_cast(latitude AS DOUBLE) AS latitude,
    try_cast(baro_altitude AS DOUBLE) AS baro_altitude,
    CASE lower(trim(on_ground)) WHEN 'true' THEN true WHEN 'false' THEN false END AS on_ground,
    try_cast(velocity AS DOUBLE) AS velocity,
    try_cast(snapshot_ts AS BIGINT) AS snapshot_ts,
    'sample' AS source
FROM sample_states

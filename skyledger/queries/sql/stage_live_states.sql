SELECT
    icao24,
    nullif(regexp_replace(callsign, '^ +| +$', '', 'g'), '') AS callsign,
    origin_country,
    longitude,
    latitude,
    baro_altitude AS baro_altitude_m,
    on_ground AS is_on_ground,
    velocity AS velocity_ms,
    snapshot_ts,
    make_timestamp(snapshot_ts * 1000000) AS snapshot_at,
    source AS data_source
FROM live_states
WHERE latitude + longitude IS NOT NULL

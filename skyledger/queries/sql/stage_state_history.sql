-- uses: latest_positions
SELECT
    icao24,
    nullif(regexp_replace(callsign, '^ +| +$', '', 'g'), '') AS callsign,
    longitude,
    latitude,
    on_ground AS is_on_ground,
    snapshot_ts,
    make_timestamp(snapshot_ts * 1000000) AS snapshot_at,
    source AS data_source
FROM latest_positions

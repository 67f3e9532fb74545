-- uses: decode_state_vectors, decode_radial_feed
SELECT
    run_id, icao24, callsign, origin_country, longitude, latitude, baro_altitude, on_ground,
    velocity, snapshot_ts, source
FROM decode_state_vectors
UNION ALL
SELECT * FROM decode_radial_feed WHERE run_id NOT IN (SELECT run_id FROM decode_state_vectors)

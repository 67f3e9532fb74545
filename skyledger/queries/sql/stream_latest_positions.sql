SELECT icao24, snapshot_ts, latitude, longitude, on_ground, collected_at
FROM state_history
WHERE icao24 IS NOT NULL
    AND latitude IS NOT NULL
    AND longitude IS NOT NULL
    AND snapshot_ts BETWEEN 946684800 AND collected_at + 86400
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY snapshot_ts DESC, collected_at DESC) = 1

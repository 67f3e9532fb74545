-- uses: latest_positions
SELECT icao24, snapshot_ts, check_name, source, collected_at
FROM latest_positions,
    (VALUES ('not_null'), ('is_recent_epoch'), ('accepted_values')) c (check_name)
WHERE CASE check_name
    WHEN 'not_null' THEN icao24 IS NULL
    WHEN 'is_recent_epoch' THEN snapshot_ts NOT BETWEEN 946684800 AND 1772668800
    ELSE source NOT IN ('primary', 'fallback')
END

-- uses: latest_positions
SELECT icao24, snapshot_ts, latitude, longitude
FROM latest_positions
WHERE latitude BETWEEN 0.8 AND 7.4 AND longitude BETWEEN 99.6 AND 119.3

-- uses: latest_positions
WITH placed AS (
    SELECT
        *,
        floor(if(latitude = 90, 89.99, latitude) / size)::INTEGER AS cell_y,
        floor(if(longitude = 180, -180, longitude) / size)::INTEGER AS cell_x,
        count(*) OVER (PARTITION BY zoom, cell_y, cell_x, snapshot_ts) AS at_once
    FROM latest_positions, (VALUES (0, 2), (1, 0.5), (2, 0.125)) zooms (zoom, size)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT
    zoom,
    cell_y,
    cell_x,
    count(*) AS positions,
    count(*) FILTER (NOT on_ground) AS airborne,
    count(DISTINCT icao24) AS aircraft,
    max(at_once) AS peak_positions
FROM placed
GROUP BY ALL

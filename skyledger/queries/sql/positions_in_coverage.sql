-- uses: latest_positions
SELECT icao24, snapshot_ts, latitude, longitude
FROM latest_positions p
WHERE EXISTS (
    FROM (VALUES (2.74, 101.70), (1.48, 110.34), (5.94, 116.05)) c (latitude, longitude)
    WHERE 12742 * asin(sqrt(
        sin(radians(p.latitude - c.latitude) / 2) ** 2
        + sin(radians(p.longitude - c.longitude) / 2) ** 2
        * cos(radians(p.latitude)) * cos(radians(c.latitude))
    )) <= 463
)

-- uses: world_sites, latest_positions
SELECT ident, icao24, snapshot_ts, on_ground, 12742 * asin(sqrt(
    sin(radians(s.latitude - p.latitude) / 2) ** 2
    + sin(radians(s.longitude - p.longitude) / 2) ** 2
    * cos(radians(s.latitude)) * cos(radians(p.latitude))
)) AS distance_km
FROM world_sites s, latest_positions p
WHERE distance_km <= 50

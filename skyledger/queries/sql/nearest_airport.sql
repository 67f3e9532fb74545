-- uses: latest_positions, world_sites
SELECT icao24, snapshot_ts, best.ident, best.km AS distance_km
FROM (
    SELECT icao24, snapshot_ts, min({km: km, ident: ident}) FILTER (km IS NOT NULL) AS best
    FROM (
        SELECT icao24, snapshot_ts, ident, 12742 * asin(sqrt(
            sin(radians(s.latitude - p.latitude) / 2) ** 2
            + sin(radians(s.longitude - p.longitude) / 2) ** 2
            * cos(radians(s.latitude)) * cos(radians(p.latitude))
        )) AS km
        FROM latest_positions p
        LEFT JOIN world_sites s ON true
    )
    GROUP BY ALL
)

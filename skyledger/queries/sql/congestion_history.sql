-- uses: home_sites, latest_positions
SELECT
    ident,
    name,
    iata_code,
    make_timestamp(snapshot_ts * 1000000) AS snapshot_at,
    count(*) FILTER (km <= 50) AS aircraft_within_50km,
    count(*) FILTER (km <= 50 AND NOT on_ground) AS aircraft_airborne
FROM (
    SELECT s.*, p.snapshot_ts, p.on_ground, 12742 * asin(sqrt(
        sin(radians(s.latitude - p.latitude) / 2) ** 2
        + sin(radians(s.longitude - p.longitude) / 2) ** 2
        * cos(radians(s.latitude)) * cos(radians(p.latitude))
    )) AS km
    FROM home_sites s, latest_positions p
)
GROUP BY ALL

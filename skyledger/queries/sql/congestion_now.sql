-- uses: stage_live_states, home_sites
SELECT
    ident,
    name,
    iata_code,
    count(*) FILTER (km <= 50) AS aircraft_within_50km,
    count(*) FILTER (km <= 50 AND is_on_ground) AS aircraft_on_ground,
    count(*) FILTER (km <= 50 AND NOT is_on_ground) AS aircraft_airborne,
    (SELECT max(snapshot_at) FROM stage_live_states) AS snapshot_at,
    (SELECT max(data_source) FROM stage_live_states) AS data_source
FROM (
    SELECT s.*, p.is_on_ground, 12742 * asin(sqrt(
        sin(radians(s.latitude - p.latitude) / 2) ** 2
        + sin(radians(s.longitude - p.longitude) / 2) ** 2
        * cos(radians(s.latitude)) * cos(radians(p.latitude))
    )) AS km
    FROM home_sites s, stage_live_states p
)
GROUP BY ident, name, iata_code

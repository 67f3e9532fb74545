-- uses: world_sites, aircraft_near_airports
WITH RECURSIVE links AS (
    SELECT a.ident AS near, b.ident AS far
    FROM world_sites a, world_sites b
    WHERE 12742 * asin(sqrt(
        sin(radians(a.latitude - b.latitude) / 2) ** 2
        + sin(radians(a.longitude - b.longitude) / 2) ** 2
        * cos(radians(a.latitude)) * cos(radians(b.latitude))
    )) <= 100
),
reach (ident, reached) AS (
    SELECT ident, ident FROM world_sites
    UNION
    SELECT ident, far FROM reach JOIN links ON near = reached
),
members AS (
    SELECT ident, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ident
),
traffic AS (
    SELECT cluster_id, count(DISTINCT (icao24, snapshot_ts)) AS aircraft
    FROM aircraft_near_airports
    JOIN members USING (ident)
    GROUP BY cluster_id
)
SELECT members.*, coalesce(aircraft, 0) AS cluster_aircraft
FROM members
LEFT JOIN traffic USING (cluster_id)

-- uses: world_sites, latest_positions, aircraft_near_airports
WITH series AS (
    SELECT ident, iso_country, snapshot_ts, count(distance_km) AS aircraft
    FROM world_sites
    JOIN (SELECT DISTINCT snapshot_ts FROM latest_positions) ON true
    LEFT JOIN aircraft_near_airports USING (ident, snapshot_ts)
    GROUP BY ALL
)
SELECT
    ident,
    iso_country,
    sum(aircraft)::BIGINT AS aircraft_total,
    avg(aircraft) AS avg_aircraft,
    max(aircraft) AS peak_aircraft,
    make_timestamp(
        first(snapshot_ts ORDER BY aircraft DESC, snapshot_ts) FILTER (aircraft > 0) * 1000000
    ) AS peak_at,
    row_number() OVER (
        PARTITION BY iso_country ORDER BY sum(aircraft) DESC, ident
    )::INTEGER AS country_rank
FROM series
GROUP BY ident, iso_country

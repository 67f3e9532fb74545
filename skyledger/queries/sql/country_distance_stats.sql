-- uses: world_sites
SELECT
    country_a, country_b, count(*) AS pairs,
    min(km) AS min_km, max(km) AS max_km, avg(km) AS mean_km
FROM (
    SELECT
        least(a.iso_country, b.iso_country) AS country_a,
        greatest(a.iso_country, b.iso_country) AS country_b,
        round(12742 * asin(sqrt(
            sin(radians(a.latitude - b.latitude) / 2) ** 2
            + sin(radians(a.longitude - b.longitude) / 2) ** 2
            * cos(radians(a.latitude)) * cos(radians(b.latitude))
        )), 1) AS km
    FROM world_sites a, world_sites b
    WHERE a.ident < b.ident
)
GROUP BY ALL

-- uses: home_sites
SELECT
    lesser.ident AS airport_a,
    lesser.name AS airport_a_name,
    greater.ident AS airport_b,
    greater.name AS airport_b_name,
    round(12742 * asin(sqrt(
        sin(radians(lesser.latitude - greater.latitude) / 2) ** 2
        + sin(radians(lesser.longitude - greater.longitude) / 2) ** 2
        * cos(radians(lesser.latitude)) * cos(radians(greater.latitude))
    )), 1) AS distance_km
FROM home_sites lesser, home_sites greater
WHERE lesser.ident < greater.ident

-- uses: airport_distances, site_codes
WITH shown AS (
    SELECT
        ident,
        code,
        first(name) OVER (
            PARTITION BY code
            ORDER BY ident IN (SELECT airport_b FROM airport_distances) DESC, name DESC
        ) AS name
    FROM site_codes
)
SELECT
    f.ident AS from_ident,
    t.ident AS to_ident,
    f.code AS from_iata,
    t.code AS to_iata,
    f.name AS from_name,
    t.name AS to_name,
    distance_km
FROM shown f, shown t, airport_distances
WHERE airport_a = least(f.ident, t.ident) AND airport_b = greatest(f.ident, t.ident)

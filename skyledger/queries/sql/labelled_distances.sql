-- uses: site_codes, airport_distances
SELECT
    *,
    (SELECT code FROM site_codes WHERE ident = airport_a) AS iata_a,
    (SELECT code FROM site_codes WHERE ident = airport_b) AS iata_b
FROM airport_distances

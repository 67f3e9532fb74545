WITH split AS (
    SELECT
        line_no,
        list_resize(
            [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ],
            15,
            ''
        ) AS f
    FROM catalog_lines
    WHERE line <> ''
)
SELECT
    line_no, f[1] AS id, f[2] AS ident, f[3] AS type, f[4] AS name, f[5] AS latitude_deg,
    f[6] AS longitude_deg, f[7] AS elevation_ft, f[8] AS continent, f[9] AS iso_country,
    f[10] AS iso_region, f[11] AS municipality, f[12] AS scheduled_service, f[13] AS icao_code,
    f[14] AS iata_code, f[15] AS keywords
FROM split
WHERE f[1] <> 'id'

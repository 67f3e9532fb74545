-- uses: known_origin_flights
SELECT
    origin_country,
    if(origin_country = 'MY', 'MY (Domestic)', origin_country) AS label,
    count(*) AS flights,
    row_number() OVER (ORDER BY count(*) DESC, origin_country)::INTEGER AS rank_no,
    rank_no <= 12 AS in_top_12
FROM known_origin_flights
GROUP BY origin_country

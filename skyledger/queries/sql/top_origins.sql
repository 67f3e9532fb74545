-- uses: known_origin_flights
SELECT
    row_number() OVER (ORDER BY count(*) DESC, origin_ident)::INTEGER AS rank_no,
    origin_ident,
    origin_name || ' (' || origin_country || ')' AS label,
    if(is_international, 'International', 'Domestic') AS flight_type,
    count(*) AS flights
FROM known_origin_flights
GROUP BY origin_ident, label, flight_type
QUALIFY rank_no <= 15

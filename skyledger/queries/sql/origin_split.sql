-- uses: route_totals, known_origin_flights
SELECT totals.*, 100 - international_pct AS domestic_pct, busiest.*
FROM (
    SELECT
        (SELECT count(*) FROM route_totals) AS routes,
        count(*) AS known_flights,
        count(*) FILTER (is_international) AS international_flights,
        count(*) FILTER (NOT is_international) AS domestic_flights,
        round_even(avg(100 * is_international::INTEGER), 0)::INTEGER AS international_pct
    FROM known_origin_flights
) totals
LEFT JOIN (
    SELECT
        origin_name AS top_origin_name,
        origin_country AS top_origin_country,
        arrival_airport_name AS top_destination_name,
        flights AS top_flights
    FROM route_totals
    ORDER BY flights DESC, arrival_airport_icao, origin_ident, arrival_airport_name
    LIMIT 1
) busiest ON true

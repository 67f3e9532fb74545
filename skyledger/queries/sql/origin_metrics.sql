-- uses: known_origin_flights
SELECT
    arrival_airport_icao,
    date_trunc('week', arrival_date)::DATE AS metric_time,
    count(*) AS origin_flights_total,
    count(*) FILTER (is_international) AS international_arrivals,
    count(*) FILTER (NOT is_international) AS domestic_arrivals,
    avg(is_international::INTEGER) AS international_share,
    count(DISTINCT origin_ident) AS distinct_origin_airports
FROM known_origin_flights
GROUP BY ALL

-- uses: resolved_flights, home_airports
SELECT
    grouped_by,
    if('T' IN grouped_by, date_trunc('month', arrival_date)::DATE, NULL) AS metric_time,
    if('A' IN grouped_by, airport_type, NULL) AS airport__airport_type,
    if('D' IN grouped_by, est_departure_airport, NULL) AS departure_airport_code,
    count(*) AS total_arrivals,
    count(DISTINCT icao24) AS arriving_aircraft
FROM resolved_flights
LEFT JOIN home_airports ON ident = arrival_airport_icao,
    unnest(['TAD', 'TA', 'TD', 'AD', 'T', 'A', 'D', 'all']) subsets (grouped_by)
GROUP BY ALL

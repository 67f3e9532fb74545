-- uses: resolved_flights, home_airports
SELECT
    name AS airport__name,
    count(*) AS total_arrivals,
    count(DISTINCT icao24) AS arriving_aircraft,
    row_number() OVER (ORDER BY count(*) DESC, name NULLS LAST)::INTEGER AS rank_no
FROM resolved_flights
LEFT JOIN home_airports ON ident = arrival_airport_icao
GROUP BY name

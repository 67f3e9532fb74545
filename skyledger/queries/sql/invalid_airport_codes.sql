-- uses: resolved_flights
SELECT *, count(*) AS flights
FROM (
    SELECT 'arrival_airport_icao', arrival_airport_icao FROM resolved_flights
    UNION ALL
    SELECT 'est_departure_airport', est_departure_airport FROM resolved_flights
) AS codes (column_name, code)
WHERE NOT regexp_full_match(code, '[A-Z0-9]{4}')
GROUP BY ALL

-- uses: resolved_flights, stage_airports, home_airports
SELECT
    est_departure_airport AS origin_ident,
    make_timestamp((first_seen + 28800) * 1000000)::DATE AS departure_date,
    arrival_airport_icao,
    iso_country AS destination_country,
    iso_country <> 'MY' AS is_international,
    count(*) AS flights
FROM resolved_flights
LEFT JOIN stage_airports ON ident = arrival_airport_icao
WHERE est_departure_airport IN (SELECT ident FROM home_airports)
GROUP BY ALL

-- uses: load_arrival_history, stage_airports
SELECT
    arrival_airport_icao,
    ident AS origin_ident,
    iso_country AS origin_country,
    iso_country <> 'MY' AS is_international,
    count(*) AS flights
FROM load_arrival_history
JOIN stage_airports ON ident = est_departure_airport
GROUP BY ALL

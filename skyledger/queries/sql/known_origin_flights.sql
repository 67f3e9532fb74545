-- uses: destined_flights, stage_airports
SELECT
    arrival_airport_icao,
    airport_name AS arrival_airport_name,
    arrival_date,
    ident AS origin_ident,
    name AS origin_name,
    iso_country AS origin_country,
    municipality AS origin_municipality,
    iso_country <> 'MY' AS is_international
FROM destined_flights
JOIN stage_airports ON ident = est_departure_airport

-- uses: resolved_flights, stage_airports
SELECT f.*, 12742 * asin(sqrt(
    sin(radians(o.latitude - d.latitude) / 2) ** 2
    + sin(radians(o.longitude - d.longitude) / 2) ** 2
    * cos(radians(o.latitude)) * cos(radians(d.latitude))
)) AS km
FROM resolved_flights f
JOIN stage_airports o ON o.ident = est_departure_airport
JOIN stage_airports d ON d.ident = arrival_airport_icao

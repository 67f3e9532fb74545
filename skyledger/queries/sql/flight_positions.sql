-- uses: resolved_flights, latest_positions, stage_airports
SELECT
    f.icao24,
    arrival_airport_icao,
    first_seen,
    snapshot_ts,
    last_seen - snapshot_ts AS seconds_to_go,
    12742 * asin(sqrt(
        sin(radians(p.latitude - d.latitude) / 2) ** 2
        + sin(radians(p.longitude - d.longitude) / 2) ** 2
        * cos(radians(p.latitude)) * cos(radians(d.latitude))
    )) AS km_to_go
FROM resolved_flights f
JOIN latest_positions p ON p.icao24 = f.icao24 AND snapshot_ts BETWEEN first_seen AND last_seen
LEFT JOIN stage_airports d ON ident = arrival_airport_icao

-- uses: congestion_history, arrivals_daily, arrival_origins
SELECT
    struct_pack(mart, airport, airport_name, iata_code, origin_ident, arrival_date, snapshot_at)
        AS identity,
    counted,
    content
FROM (
    SELECT 'congestion_history', ident, name, iata_code, NULL, NULL, snapshot_at,
        aircraft_within_50km, to_json(m)
    FROM congestion_history m
    UNION ALL
    SELECT 'arrivals_daily', arrival_airport_icao, airport_name, iata_code, NULL, arrival_date,
        NULL, arrivals, to_json(m)
    FROM arrivals_daily m
    UNION ALL
    SELECT 'arrival_origins', arrival_airport_icao, arrival_airport_name, NULL, origin_ident,
        arrival_date, NULL, flights, to_json(m)
    FROM arrival_origins m
) AS marts (
    mart, airport, airport_name, iata_code, origin_ident, arrival_date, snapshot_at,
    counted, content
)

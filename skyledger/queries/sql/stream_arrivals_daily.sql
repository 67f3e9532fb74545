-- uses: load_arrival_history, home_airports
SELECT
    arrival_airport_icao,
    name AS airport_name,
    iata_code,
    make_timestamp((last_seen + 28800) * 1000000)::DATE AS arrival_date,
    count(*) AS arrivals
FROM load_arrival_history
LEFT JOIN home_airports ON icao_code = arrival_airport_icao
GROUP BY ALL

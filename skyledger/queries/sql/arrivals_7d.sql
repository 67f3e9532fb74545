-- uses: destined_flights
SELECT
    arrival_airport_icao,
    airport_name,
    iata_code,
    count(*) AS arrivals_7d,
    round(count(*) / 7, 1) AS arrivals_per_day,
    make_timestamp(min(last_seen) * 1000000) AS earliest_arrival,
    make_timestamp(max(last_seen) * 1000000) AS latest_arrival
FROM destined_flights
WHERE last_seen >= 1772582400 - 7 * 86400
GROUP BY ALL

-- uses: arrivals_7d
SELECT * REPLACE (
    strftime(earliest_arrival + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M') AS earliest_arrival,
    strftime(latest_arrival + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M') AS latest_arrival
)
FROM arrivals_7d

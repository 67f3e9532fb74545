-- uses: resolved_flights
SELECT arrival_airport_icao, spine_day::DATE AS metric_time, count(*) AS arrivals_rolling_7d
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) spine (spine_day)
JOIN resolved_flights ON arrival_date BETWEEN spine_day::DATE - 6 AND spine_day::DATE
GROUP BY ALL

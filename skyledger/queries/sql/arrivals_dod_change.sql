-- uses: resolved_flights
WITH daily AS (
    SELECT arrival_airport_icao, arrival_date AS metric_time, count(*) AS total_arrivals
    FROM resolved_flights
    WHERE last_seen IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, today.total_arrivals - yesterday.total_arrivals AS arrivals_dod_change
FROM daily today
LEFT JOIN daily yesterday
    ON yesterday.arrival_airport_icao = today.arrival_airport_icao
    AND yesterday.metric_time = today.metric_time - 1

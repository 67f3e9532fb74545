-- uses: resolved_flights
SELECT
    arrival_airport_icao,
    max(in_hour) AS peak_arrivals,
    make_timestamp(first(last_seen ORDER BY in_hour DESC, last_seen) * 1000000) AS peak_start,
    count(*) AS arrivals
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY arrival_airport_icao ORDER BY last_seen
        RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING
    ) AS in_hour
    FROM resolved_flights
    WHERE last_seen IS NOT NULL
)
GROUP BY ALL

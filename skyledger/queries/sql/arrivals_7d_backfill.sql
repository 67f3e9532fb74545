WITH cuts AS (
    SELECT DISTINCT
        make_timestamp(collected_at * 1000000)::DATE AS report_date,
        epoch(report_date + 1)::BIGINT AS cut
    FROM arrival_history
),
known AS (
    SELECT *
    FROM cuts
    JOIN arrival_history ON collected_at < cut
    QUALIFY row_number() OVER (
        PARTITION BY cut, icao24, arrival_airport_icao, first_seen
        ORDER BY collected_at DESC
    ) = 1
)
SELECT report_date, arrival_airport_icao, count(*) AS arrivals_7d
FROM known
WHERE last_seen >= cut - 7 * 86400
GROUP BY ALL

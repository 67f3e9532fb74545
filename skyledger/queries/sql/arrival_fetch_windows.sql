WITH polled AS (
    SELECT DISTINCT
        run_id, started_at, started_at - coalesce(lookback_s, 604800) AS oldest,
        unnest(airports) AS airport
    FROM collector_runs
),
planned AS (
    SELECT run_id, airport, greatest(range_end - 86400, oldest) AS range_begin, range_end
    FROM (SELECT *, unnest(range(started_at, oldest, -86400)) AS range_end FROM polled)
    WHERE airport IS NOT NULL
)
SELECT
    run_id,
    airport,
    range_begin,
    range_end,
    count(response_id) AS attempts,
    CASE
        WHEN min(status) < 400 THEN 'answered'
        WHEN bool_or(status = 404) THEN 'no_flights'
        WHEN count(response_id) > 0 THEN 'failed'
        ELSE 'missing'
    END AS outcome
FROM planned
LEFT JOIN arrival_responses USING (run_id, airport, range_begin, range_end)
GROUP BY ALL

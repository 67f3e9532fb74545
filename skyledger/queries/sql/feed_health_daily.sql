-- uses: served_states, state_run_times
WITH served AS (
    SELECT run_id, source, count(*) AS states FROM served_states GROUP BY ALL
),
failed AS (
    SELECT run_id, count(*) FILTER (status IS NULL OR status >= 400) AS responses
    FROM state_responses
    GROUP BY run_id
)
SELECT
    make_timestamp(collected_at * 1000000)::DATE AS run_date,
    count(*) AS runs,
    count(*) FILTER (source = 'primary') AS primary_runs,
    count(*) FILTER (source = 'fallback') AS fallback_runs,
    count(*) FILTER (source IS NULL) AS unserved_runs,
    coalesce(sum(states), 0)::BIGINT AS states,
    sum(responses)::BIGINT AS failed_responses
FROM state_run_times
JOIN failed USING (run_id)
LEFT JOIN served USING (run_id)
GROUP BY run_date

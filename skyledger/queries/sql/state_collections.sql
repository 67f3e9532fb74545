-- uses: served_states, state_run_times
SELECT strftime(make_timestamp(collected_at * 1000000), '%Y-%m') AS collected_month, *
FROM (
    SELECT *, true AS was_stored FROM state_history
    UNION ALL BY NAME
    SELECT * EXCLUDE (run_id), false AS was_stored
    FROM served_states
    JOIN state_run_times USING (run_id)
)

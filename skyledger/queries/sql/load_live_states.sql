-- uses: served_states, state_run_times, load_sample_states
SELECT * FROM served_states
UNION ALL
SELECT run_id, s.*
FROM state_run_times, load_sample_states s
WHERE run_id NOT IN (SELECT run_id FROM served_states)

-- uses: load_live_states, state_run_times
SELECT * EXCLUDE (run_id)
FROM load_live_states
WHERE run_id = (SELECT run_id FROM state_run_times ORDER BY collected_at DESC, run_id DESC LIMIT 1)

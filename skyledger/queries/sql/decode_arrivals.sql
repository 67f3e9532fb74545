-- uses: answered_flights, arrival_run_times, broken_arrival_runs
SELECT f.* EXCLUDE (fetched_at), collected_at
FROM answered_flights f
JOIN arrival_run_times USING (run_id)
WHERE run_id NOT IN (FROM broken_arrival_runs)

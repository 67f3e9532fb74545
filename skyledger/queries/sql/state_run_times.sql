SELECT run_id, min(fetched_at) AS collected_at FROM state_responses GROUP BY run_id

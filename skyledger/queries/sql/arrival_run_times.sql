SELECT run_id, min(fetched_at) AS collected_at FROM arrival_responses GROUP BY run_id

-- uses: stage_airports
SELECT * FROM stage_airports WHERE has_scheduled_service

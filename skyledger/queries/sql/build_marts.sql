-- uses: stage_airports, stage_live_states, stage_state_history, stage_arrivals, home_airports
-- uses: airport_distances, congestion_now, congestion_history, arrivals_7d, arrivals_daily
-- uses: arrival_origins
SELECT
    model,
    if(model LIKE 'stage%', 'staging', 'mart') AS layer,
    row_count,
    coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'stage_airports', count(*), count(*) FROM stage_airports
    UNION ALL SELECT 'stage_live_states', count(*), count(*) FROM stage_live_states
    UNION ALL SELECT 'stage_state_history', count(*), count(*) FROM stage_state_history
    UNION ALL SELECT 'stage_arrivals', count(*), count(*) FROM stage_arrivals
    UNION ALL SELECT 'home_airports', count(*), count(*) FROM home_airports
    UNION ALL
    SELECT 'airport_distances', count(*), sum((distance_km * 10)::BIGINT) FROM airport_distances
    UNION ALL SELECT 'congestion_now', count(*), sum(aircraft_within_50km) FROM congestion_now
    UNION ALL
    SELECT 'congestion_history', count(*), sum(aircraft_within_50km) FROM congestion_history
    UNION ALL SELECT 'arrivals_7d', count(*), sum(arrivals_7d) FROM arrivals_7d
    UNION ALL SELECT 'arrivals_daily', count(*), sum(arrivals) FROM arrivals_daily
    UNION ALL SELECT 'arrival_origins', count(*), sum(flights) FROM arrival_origins
) AS models (model, row_count, total)

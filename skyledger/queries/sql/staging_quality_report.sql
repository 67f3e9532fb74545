-- uses: stage_airports, stage_live_states, stage_state_history, stage_arrivals
SELECT model, unnest(checks, recursive := true)
FROM (
    SELECT 'stage_airports', [
        ('airport_id', 'unique', (SELECT count(*) FROM (
            SELECT 1 FROM stage_airports GROUP BY airport_id HAVING count(airport_id) > 1))),
        ('ident', 'unique', (SELECT count(*) FROM (
            SELECT 1 FROM stage_airports GROUP BY ident HAVING count(ident) > 1))),
        ('airport_id', 'not_null', count(*) - count(airport_id)),
        ('ident', 'not_null', count(*) - count(ident)),
        ('latitude', 'not_null', count(*) - count(latitude)),
        ('longitude', 'not_null', count(*) - count(longitude)),
        ('airport_type', 'accepted_values', count(*) FILTER (
            airport_type NOT IN ('large_airport', 'medium_airport', 'small_airport')))
    ]::STRUCT(column_name VARCHAR, check_name VARCHAR, failures BIGINT)[]
    FROM stage_airports
    UNION ALL
    SELECT 'stage_live_states', [
        ('icao24', 'not_null', count(*) - count(icao24)),
        ('snapshot_ts', 'is_recent_epoch', count(*) FILTER (
            snapshot_ts NOT BETWEEN 946684800 AND 1772668800)),
        ('data_source', 'accepted_values', count(*) FILTER (
            data_source NOT IN ('primary', 'fallback', 'sample')))
    ]
    FROM stage_live_states
    UNION ALL
    SELECT 'stage_state_history', [
        ('icao24', 'not_null', count(*) - count(icao24)),
        ('snapshot_ts', 'is_recent_epoch', count(*) FILTER (
            snapshot_ts NOT BETWEEN 946684800 AND 1772668800)),
        ('data_source', 'accepted_values', count(*) FILTER (
            data_source NOT IN ('primary', 'fallback')))
    ]
    FROM stage_state_history
    UNION ALL
    SELECT 'stage_arrivals', [
        ('arrival_airport_icao', 'not_null', count(*) - count(arrival_airport_icao))
    ]
    FROM stage_arrivals
) AS models (model, checks)

-- uses: mart_cells
WITH declared AS (
    SELECT mart, unnest(checked) AS column_name, check_name
    FROM (
        VALUES
            ('home_airports', 'unique', ['airport_id', 'ident']),
            ('home_airports', 'not_null', ['airport_id', 'ident', 'name']),
            ('airport_distances', 'not_null', ['distance_km']),
            ('airport_distances', 'accepted_range', ['distance_km']),
            ('congestion_now', 'unique', ['ident']),
            ('congestion_now', 'not_null', ['ident', 'aircraft_within_50km']),
            ('congestion_history', 'not_null', ['ident', 'snapshot_at', 'aircraft_within_50km']),
            ('arrivals_7d', 'unique', ['arrival_airport_icao']),
            ('arrivals_7d', 'is_icao_code', ['arrival_airport_icao']),
            ('arrivals_daily', 'is_icao_code', ['arrival_airport_icao']),
            ('arrivals_daily', 'not_null', ['arrivals']),
            ('arrival_origins', 'is_icao_code', ['arrival_airport_icao', 'origin_ident']),
            ('arrival_origins', 'not_null', [
                'arrival_airport_icao', 'origin_ident', 'origin_country', 'is_international',
                'flights'
            ])
    ) AS checks (mart, check_name, checked)
)
SELECT
    mart AS model,
    column_name,
    check_name,
    coalesce(sum(CASE check_name
        WHEN 'unique' THEN (cell IS NOT NULL AND copies > 1)::INTEGER
        WHEN 'not_null' THEN if(cell IS NULL, copies, 0)
        WHEN 'accepted_range' THEN if(try_cast(cell AS DOUBLE) NOT BETWEEN 0 AND 5000, copies, 0)
        WHEN 'is_icao_code' THEN if(NOT regexp_full_match(cell, '[A-Z0-9]{4}'), copies, 0)
    END), 0)::BIGINT AS failures
FROM declared
LEFT JOIN (SELECT *, count(*) AS copies FROM mart_cells GROUP BY ALL) USING (mart, column_name)
GROUP BY ALL

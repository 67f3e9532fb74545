-- uses: home_airports, airport_distances, congestion_now, congestion_history, arrivals_7d
-- uses: arrivals_daily, arrival_origins
SELECT mart, unnest(json_keys(content)) AS column_name, unnest(content ->> '$.*') AS cell
FROM (
    SELECT 'home_airports', to_json(m) FROM home_airports m
    UNION ALL SELECT 'airport_distances', to_json(m) FROM airport_distances m
    UNION ALL SELECT 'congestion_now', to_json(m) FROM congestion_now m
    UNION ALL SELECT 'congestion_history', to_json(m) FROM congestion_history m
    UNION ALL SELECT 'arrivals_7d', to_json(m) FROM arrivals_7d m
    UNION ALL SELECT 'arrivals_daily', to_json(m) FROM arrivals_daily m
    UNION ALL SELECT 'arrival_origins', to_json(m) FROM arrival_origins m
) AS marts (mart, content)

-- uses: home_airports, labelled_distances, congestion_now, congestion_history, arrivals_7d
-- uses: arrivals_daily, route_totals, run_metadata
SELECT extract_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'airports_my', count(*), sum(length(name)) FROM home_airports
    UNION ALL SELECT 'distances', count(*), sum((distance_km * 10)::BIGINT) FROM labelled_distances
    UNION ALL SELECT 'congestion', count(*), sum(aircraft_within_50km) FROM congestion_now
    UNION ALL
    SELECT 'congestion_history', count(*), sum(aircraft_within_50km) FROM congestion_history
    UNION ALL SELECT 'arrivals', count(*), sum(arrivals_7d) FROM arrivals_7d
    UNION ALL SELECT 'arrivals_daily', count(*), sum(arrivals) FROM arrivals_daily
    UNION ALL SELECT 'arrival_origins', count(*), sum(flights) FROM route_totals
    UNION ALL SELECT 'meta', count(*), 0 FROM run_metadata
) AS extracts (extract_name, row_count, total)

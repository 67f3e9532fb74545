-- uses: home_airports, airport_distances, congestion_now, arrivals_7d, arrivals_daily
-- uses: route_totals, run_metadata
SELECT section, item, arrival_date, figure::DOUBLE AS value, generated_at_utc, aircraft_source
FROM (
    SELECT 'daily', arrival_airport_icao, arrival_date, sum(arrivals) FROM arrivals_daily
    GROUP BY ALL
    UNION ALL SELECT 'airports', 'total', NULL, count(*) FROM home_airports
    UNION ALL SELECT 'airports', 'scheduled', NULL, count(*) FROM home_airports
    WHERE has_scheduled_service
    UNION ALL SELECT 'airports', airport_type, NULL, count(*) FROM home_airports GROUP BY ALL
    UNION ALL SELECT 'congestion', ident, NULL, aircraft_within_50km FROM congestion_now
    UNION ALL SELECT 'arrivals', arrival_airport_icao, NULL, sum(a.arrivals_7d) FROM arrivals_7d a
    GROUP BY ALL
    UNION ALL SELECT 'distances', 'pairs', NULL, count(*) FROM airport_distances
    UNION ALL SELECT 'distances', 'min_km', NULL, min(distance_km) FROM airport_distances
    UNION ALL SELECT 'distances', 'max_km', NULL, max(distance_km) FROM airport_distances
    UNION ALL
    SELECT 'distances', 'mean_km', NULL, round_even(avg((distance_km * 10)::BIGINT), 0) / 10
    FROM airport_distances
    UNION ALL SELECT 'origins', 'domestic', NULL, coalesce(sum(flights), 0) FROM route_totals
    WHERE NOT is_international
    UNION ALL SELECT 'origins', 'international', NULL, coalesce(sum(flights), 0) FROM route_totals
    WHERE is_international
    UNION ALL SELECT 'countries', origin_country, NULL, sum(flights) FROM route_totals GROUP BY ALL
) AS figures (section, item, arrival_date, figure), run_metadata

-- uses: home_airports, home_sites, airport_distances, arrivals_7d, top_congested
SELECT
    (SELECT count(*) FROM home_airports) AS airports,
    (SELECT count(*) FROM home_sites) AS scheduled_airports,
    (SELECT count(*) FROM airport_distances) AS distance_pairs,
    (SELECT coalesce(sum(arrivals_7d), 0)::BIGINT FROM arrivals_7d) AS recent_arrivals,
    coalesce(
        (
            SELECT iata_code || ' · ' || aircraft_within_50km || ' aircraft'
            FROM top_congested
            WHERE rank_no = 1
        ),
        'quiet now'
    ) AS busiest_now

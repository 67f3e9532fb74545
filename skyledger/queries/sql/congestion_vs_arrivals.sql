-- uses: congestion_history, home_sites, resolved_flights
SELECT
    ident,
    count(*) AS snapshots,
    sum(aircraft)::BIGINT AS aircraft_total,
    sum(landings)::BIGINT AS landings_total,
    if(
        count(DISTINCT aircraft) > 1 AND count(DISTINCT landings) > 1,
        corr(aircraft, landings),
        NULL
    ) AS correlation
FROM (
    SELECT ident, snapshot_at, aircraft_within_50km AS aircraft, count(last_seen) AS landings
    FROM congestion_history
    JOIN home_sites USING (ident)
    LEFT JOIN resolved_flights
        ON arrival_airport_icao = icao_code
        AND last_seen BETWEEN epoch(snapshot_at) - 1800 AND epoch(snapshot_at) + 1800
    GROUP BY ALL
)
GROUP BY ident

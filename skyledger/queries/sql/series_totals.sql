-- uses: arrivals_daily, home_sites, congestion_history
SELECT
    ident,
    count(c.snapshot_at) AS snapshots,
    coalesce(sum(aircraft_within_50km), 0)::BIGINT AS aircraft_total,
    coalesce(max(aircraft_within_50km), 0) AS peak_aircraft,
    (
        SELECT coalesce(sum(d.arrivals), 0)::BIGINT
        FROM arrivals_daily d
        WHERE d.arrival_airport_icao = s.icao_code
            AND d.airport_name = s.name
            AND d.iata_code = s.iata_code
    ) AS arrivals
FROM home_sites s
LEFT JOIN congestion_history c USING (ident)
GROUP BY ident, s.icao_code, s.name, s.iata_code

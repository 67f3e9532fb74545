-- uses: congestion_history
SELECT
    iata_code AS airport__iata_code,
    (snapshot_at + INTERVAL 8 HOUR)::DATE AS metric_time,
    avg(aircraft_within_50km) AS avg_airport_congestion,
    max(aircraft_within_50km) AS peak_airport_congestion
FROM congestion_history
GROUP BY ALL

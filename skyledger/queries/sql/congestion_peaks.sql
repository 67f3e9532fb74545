-- uses: congestion_history
SELECT iata_code, max(aircraft_within_50km) AS peak FROM congestion_history GROUP BY iata_code

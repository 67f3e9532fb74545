-- uses: decode_arrivals
SELECT icao24, callsign, est_departure_airport, arrival_airport_icao, first_seen, last_seen
FROM decode_arrivals
QUALIFY rank() OVER (ORDER BY collected_at DESC, run_id DESC) = 1
UNION ALL BY NAME
SELECT * FROM live_arrivals WHERE NOT EXISTS (FROM decode_arrivals)

-- uses: congestion_history, congestion_peaks
SELECT ident, iata_code, snapshot_at, aircraft_within_50km, peak
FROM congestion_history
JOIN (FROM congestion_peaks ORDER BY peak DESC, iata_code LIMIT 6) USING (iata_code)

-- uses: congestion_history, congestion_peaks
SELECT ident, iata_code, snapshot_at, aircraft_within_50km, peak
FROM congestion_history
JOIN congestion_peaks USING (iata_code)
WHERE peak > 0

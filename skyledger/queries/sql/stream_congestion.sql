-- uses: congestion_history
SELECT * FROM congestion_history

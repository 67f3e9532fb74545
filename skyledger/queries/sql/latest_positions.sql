-- uses: load_state_history
SELECT * FROM load_state_history WHERE latitude IS NOT NULL AND longitude IS NOT NULL

SELECT *
FROM state_history
QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_ts ORDER BY collected_at DESC) = 1

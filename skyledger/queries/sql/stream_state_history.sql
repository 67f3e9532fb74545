SELECT
    strftime(make_timestamp(collected_at * 1000000), '%Y-%m') AS collected_month, *
FROM state_history
QUALIFY row_number() OVER (
    PARTITION BY collected_month, icao24, snapshot_ts
    ORDER BY collected_at DESC
) = 1

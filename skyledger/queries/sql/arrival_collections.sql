-- uses: decode_arrivals
SELECT strftime(make_timestamp(collected_at * 1000000), '%Y-%m') AS collected_month, *
FROM (
    SELECT *, true AS was_stored FROM arrival_history
    UNION ALL BY NAME
    SELECT * EXCLUDE (response_id, item_no, run_id), false AS was_stored FROM decode_arrivals
)

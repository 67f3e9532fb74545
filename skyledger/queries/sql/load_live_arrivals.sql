-- uses: decode_arrivals, arrival_run_times, broken_arrival_runs
WITH runs AS (
    SELECT
        *,
        row_number() OVER (ORDER BY collected_at, run_id) AS place,
        (SELECT count(*) FROM decode_arrivals d WHERE d.run_id = r.run_id) AS fetched_rows
    FROM arrival_run_times r
)
SELECT
    r.run_id,
    CASE
        WHEN r.run_id IN (FROM broken_arrival_runs) THEN 'failed'
        WHEN r.fetched_rows = 0 THEN 'empty'
        ELSE 'replaced'
    END AS outcome,
    r.fetched_rows,
    good.run_id AS serving_run_id,
    coalesce(good.fetched_rows, (SELECT count(*) FROM live_arrivals)) AS table_rows
FROM runs r
ASOF LEFT JOIN (FROM runs WHERE fetched_rows > 0) good ON r.place >= good.place

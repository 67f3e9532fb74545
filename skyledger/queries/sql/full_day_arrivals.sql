-- uses: arrivals_daily
SELECT *
FROM arrivals_daily
WHERE arrival_date IS NOT NULL
QUALIFY count(DISTINCT arrival_date) OVER () < 4
    OR arrival_date NOT IN (min(arrival_date) OVER (), max(arrival_date) OVER ())

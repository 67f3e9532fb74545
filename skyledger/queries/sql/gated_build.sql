-- uses: enforce_mart_contracts, build_marts, staging_quality_report, mart_quality_report
WITH own AS (
    SELECT
        model,
        row_count,
        count(*) FILTER (failures > 0) AS failed_checks,
        model IN (SELECT mart FROM enforce_mart_contracts WHERE violated) AS rejected
    FROM build_marts
    JOIN (FROM staging_quality_report UNION ALL FROM mart_quality_report) USING (model)
    GROUP BY model, row_count
),
judged AS (
    SELECT
        *,
        EXISTS (
            FROM own upstream
            WHERE (upstream.rejected OR upstream.failed_checks > 0)
                AND m.model NOT LIKE 'stage%'
                AND CASE upstream.model
                    WHEN 'stage_airports' THEN true
                    WHEN 'home_airports' THEN m.model <> 'home_airports'
                    WHEN 'stage_live_states' THEN m.model = 'congestion_now'
                    WHEN 'stage_state_history' THEN m.model = 'congestion_history'
                    WHEN 'stage_arrivals' THEN m.model LIKE 'arrival%'
                END
        ) AS skipped
    FROM own m
)
SELECT
    model,
    CASE
        WHEN skipped THEN 'skipped'
        WHEN rejected THEN 'rejected'
        WHEN failed_checks > 0 THEN 'failed'
        ELSE 'passed'
    END AS status,
    if(skipped OR rejected, NULL, failed_checks) AS failed_checks,
    if(skipped OR rejected, NULL, row_count) AS row_count
FROM judged

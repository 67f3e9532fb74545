-- uses: series_rows
-- replaces: rows_after = collected_series_rows
SELECT
    unnest(coalesce(a.identity, b.identity)),
    CASE WHEN b.content IS NULL THEN 'insert' WHEN a.content IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    b.counted AS count_before,
    a.counted AS count_after
FROM series_rows b
FULL JOIN rows_after a ON to_json(a.identity) = to_json(b.identity)
WHERE a.content IS DISTINCT FROM b.content

-- The words and items that benchmark_leaks counts, by joining all windows, in DuckDB SQL.
WITH texts AS (
    SELECT
        doc_id,
        item_id::VARCHAR AS item,
        regexp_extract_all(
            translate(concat(text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND width > 0
),
windows AS MATERIALIZED (
    SELECT
        doc_id,
        item,
        width,
        unnest(range(len(words) - width + 1)) AS start,
        unnest([
            array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)
        ]) AS spelled
    FROM texts
    JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
),
hits AS (
    SELECT doc.doc_id, test.item, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM (FROM windows WHERE doc_id IS NOT NULL) AS doc
    JOIN (FROM windows WHERE doc_id IS NULL) AS test USING (spelled)
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT hits.item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id

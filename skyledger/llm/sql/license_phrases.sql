-- Where license_scan finds the four most common license names, in DuckDB SQL.
WITH texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(concat(text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
phrases (label, phrase) AS (
    VALUES
        ('gpl', ['gnu', 'general', 'public', 'license']),
        ('apache', ['apache', 'license']),
        ('cc-by', ['cc', 'by']),
        ('mit', ['mit', 'license'])
),
places AS (
    SELECT
        doc_id,
        label,
        unnest([n FOR n IN range(len(words)) IF words[n + 1:n + len(phrase)] = phrase]) AS start
    FROM texts
    JOIN phrases ON list_has_all(words, phrase)
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(start) AS n_base,
    min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts
LEFT JOIN places USING (doc_id)
GROUP BY doc_id

WITH candidates AS (
    SELECT
        reply_id,
        if(
            reply_text LIKE '%```json%```%',
            split_part(reply_text[strpos(reply_text, '```json') + 7:], '```', 1),
            reply_text
        ) AS candidate
    FROM chat_replies
),
specs AS (
    SELECT reply_id, CASE WHEN json_valid(candidate) THEN candidate::JSON END AS spec
    FROM candidates
),
points AS (
    SELECT
        *,
        unnest(json_extract(spec, '$.data[*]')) AS point,
        generate_subscripts(json_extract(spec, '$.data[*]'), 1) - 1 AS item_no
    FROM specs
    WHERE (spec ->> '$.chart') IN ('bar', 'line', 'pie')
)
SELECT
    reply_id,
    item_no::INTEGER AS item_no,
    spec ->> '$.chart' AS chart,
    if(json_type(spec, '$.title') = 'VARCHAR', spec ->> '$.title', '') AS title,
    if(json_type(spec, '$.x_label') = 'VARCHAR', spec ->> '$.x_label', NULL) AS x_label,
    if(json_type(spec, '$.y_label') = 'VARCHAR', spec ->> '$.y_label', NULL) AS y_label,
    point ->> '$.label' AS label,
    try_cast(point ->> '$.value' AS DOUBLE) AS value
FROM points
WHERE item_no < 15 AND reply_id NOT IN (
    SELECT reply_id
    FROM points
    WHERE (
        json_type(point, '$.label') = 'VARCHAR'
        AND json_type(point, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    ) IS NOT TRUE
)

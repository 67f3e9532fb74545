-- uses: refreshed_catalog
SELECT
    ident,
    coalesce(n.name, o.name) AS name,
    coalesce(n.iso_country, o.iso_country) AS iso_country,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'dropped' ELSE 'changed' END
        AS change,
    array_to_string(
        [c FOR c IN json_keys(to_json(o)) IF (to_json(o) ->> c) <> (to_json(n) ->> c)], ','
    ) AS changed_columns
FROM airport_catalog o
FULL JOIN refreshed_catalog n USING (ident)
WHERE o IS DISTINCT FROM n

-- uses: catalog_entries
SELECT * EXCLUDE (line_no) FROM catalog_entries
QUALIFY row_number() OVER (PARTITION BY ident ORDER BY line_no) = 1

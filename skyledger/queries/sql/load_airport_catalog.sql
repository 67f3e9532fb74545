-- uses: catalog_entries
SELECT * EXCLUDE (line_no) FROM catalog_entries

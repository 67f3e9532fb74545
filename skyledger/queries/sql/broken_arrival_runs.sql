-- uses: accepted_answers
SELECT DISTINCT run_id FROM accepted_answers WHERE json_type(document) IS DISTINCT FROM 'ARRAY'

SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
FROM arrival_responses
WHERE status < 400

-- uses: route_nodes, route_edges
WITH RECURSIVE walks (ident, legs, next_stop) AS (
    (SELECT ident, 0, NULL::VARCHAR FROM route_nodes ORDER BY inbound_flights DESC, ident LIMIT 1)
    UNION ALL
    SELECT src, legs + 1, min(dst)
    FROM walks
    JOIN route_edges ON dst = ident
    WHERE legs < (SELECT count(DISTINCT dst) FROM route_edges)
    GROUP BY src, legs
)
SELECT ident, legs, next_stop
FROM route_nodes
LEFT JOIN walks USING (ident)
QUALIFY row_number() OVER (PARTITION BY ident ORDER BY legs) = 1

-- uses: route_nodes, route_edges
WITH RECURSIVE moves AS (
    SELECT
        a.ident AS src,
        b.ident AS dst,
        n,
        if(a.outbound_flights = 0, 1 / n, e.weight / a.outbound_flights) AS chance
    FROM route_nodes a
    JOIN (SELECT ident, count(*) OVER () AS n FROM route_nodes) b ON true
    LEFT JOIN route_edges e ON e.src = a.ident AND e.dst = b.ident
),
scores (step, ident, score) AS (
    SELECT 0, ident, 1 / count(*) OVER () FROM route_nodes
    UNION ALL
    SELECT step + 1, dst, 0.15 / n + 0.85 * coalesce(sum(score * chance), 0)
    FROM scores
    JOIN moves ON src = ident
    WHERE step < 20
    GROUP BY step, dst, n
)
SELECT route_nodes.*, score FROM route_nodes JOIN scores USING (ident) WHERE step = 20

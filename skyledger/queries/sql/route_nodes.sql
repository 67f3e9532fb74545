-- uses: route_edges
SELECT
    ident,
    sum(if(ident = dst, weight, 0))::BIGINT AS inbound_flights,
    sum(if(ident = src, weight, 0))::BIGINT AS outbound_flights
FROM (SELECT *, unnest([src, dst]) AS ident FROM route_edges)
GROUP BY ident

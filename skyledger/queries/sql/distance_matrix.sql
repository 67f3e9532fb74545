-- uses: symmetric_distances
SELECT from_iata, list(km ORDER BY to_iata) AS distances_km
FROM (
    SELECT from_iata, to_iata, coalesce(max(distance_km), 0) AS km
    FROM (SELECT DISTINCT from_iata FROM symmetric_distances)
    JOIN (SELECT DISTINCT to_iata FROM symmetric_distances) ON true
    LEFT JOIN symmetric_distances USING (from_iata, to_iata)
    GROUP BY ALL
)
GROUP BY from_iata

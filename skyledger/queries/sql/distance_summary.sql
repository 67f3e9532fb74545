-- uses: airport_distances
SELECT
    kind,
    row_number() OVER (
        PARTITION BY kind ORDER BY direction * distance_km, airport_a, airport_b
    )::INTEGER AS rank_no,
    airport_a_name,
    airport_b_name,
    distance_km,
    count(*) OVER whole AS pairs,
    min(distance_km) OVER whole AS min_km,
    max(distance_km) OVER whole AS max_km,
    round_even(avg((distance_km * 10)::BIGINT) OVER whole, 0) / 10 AS mean_km
FROM airport_distances, (VALUES ('closest', 1), ('farthest', -1)) kinds (kind, direction)
WHERE distance_km IS NOT NULL
WINDOW whole AS (PARTITION BY kind)
QUALIFY rank_no <= 5

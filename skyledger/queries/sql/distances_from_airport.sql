-- uses: paired_airport_names, airport_distances
SELECT
    name AS from_airport,
    row_number() OVER (
        PARTITION BY name ORDER BY distance_km NULLS LAST, to_airport
    )::INTEGER AS rank_no,
    to_airport,
    distance_km
FROM (
    SELECT *, if(airport_a_name = name, airport_b_name, airport_a_name) AS to_airport
    FROM paired_airport_names
    JOIN airport_distances ON name IN (airport_a_name, airport_b_name)
)

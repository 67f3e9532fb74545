-- uses: airport_distances
SELECT airport_a_name AS name FROM airport_distances
UNION
SELECT airport_b_name FROM airport_distances

-- uses: congestion_now
SELECT
    row_number() OVER (ORDER BY aircraft_within_50km DESC, ident)::INTEGER AS rank_no,
    ident,
    name,
    iata_code,
    aircraft_within_50km
FROM congestion_now
WHERE aircraft_within_50km > 0
QUALIFY rank_no <= 10

-- uses: accepted_answers
SELECT
    response_id,
    item_no::INTEGER AS item_no,
    run_id,
    flight ->> 'icao24' AS icao24,
    nullif(regexp_replace(flight ->> 'callsign', '^\s+|\s+$', '', 'g'), '') AS callsign,
    flight ->> 'estDepartureAirport' AS est_departure_airport,
    airport AS arrival_airport_icao,
    try_cast(flight ->> 'firstSeen' AS BIGINT) AS first_seen,
    try_cast(flight ->> 'lastSeen' AS BIGINT) AS last_seen,
    fetched_at
FROM (
    SELECT
        response_id,
        run_id,
        airport,
        fetched_at,
        unnest(json_extract(document, '$[*]')) AS flight,
        generate_subscripts(json_extract(document, '$[*]'), 1) - 1 AS item_no
    FROM accepted_answers
)
WHERE json_type(flight) = 'OBJECT'

-- uses: stage_arrivals
WITH counts AS (
    SELECT
        arrival_airport_icao,
        nullif(regexp_extract(callsign, '^([A-Z]{3})[0-9]', 1), '') AS airline,
        count(*) AS flights,
        count(DISTINCT icao24) AS aircraft
    FROM stage_arrivals
    GROUP BY ALL
)
SELECT
    own.*,
    own.flights / sum(other.flights) AS share,
    CASE WHEN own.airline IS NOT NULL THEN count(other.airline) FILTER (
        other.flights > own.flights OR other.flights = own.flights AND other.airline <= own.airline
    )::INTEGER END AS rank_no
FROM counts own
JOIN counts other USING (arrival_airport_icao)
GROUP BY own.arrival_airport_icao, own.airline, own.flights, own.aircraft

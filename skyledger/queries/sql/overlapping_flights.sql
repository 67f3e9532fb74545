-- uses: resolved_flights
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT icao24, arrival_airport_icao, first_seen, last_seen, row_number() OVER () AS leg
    FROM resolved_flights
    WHERE icao24 IS NOT NULL AND first_seen < last_seen
),
links AS MATERIALIZED (
    SELECT a.leg, b.leg AS other
    FROM legs a
    JOIN legs b USING (icao24)
    WHERE a.leg <> b.leg AND a.first_seen < b.last_seen AND b.first_seen < a.last_seen
),
reached AS (
    FROM links
    UNION
    SELECT reached.leg, links.other FROM reached JOIN links ON links.leg = reached.other
)
SELECT
    own.icao24,
    own.arrival_airport_icao,
    own.first_seen,
    own.last_seen,
    any_value((SELECT count(*) FROM links WHERE links.leg = own.leg)) AS overlap_count,
    min(member.first_seen) AS group_start,
    max(member.last_seen) AS group_end,
    count(*) AS group_flights
FROM reached
JOIN legs own ON own.leg = reached.leg
JOIN legs member ON member.leg = reached.other
GROUP BY 1, 2, 3, 4

-- uses: resolved_flights
WITH legs AS (
    FROM resolved_flights WHERE icao24 IS NOT NULL AND first_seen <= last_seen
)
SELECT
    leg.*,
    earlier.arrival_airport_icao AS previous_airport,
    leg.first_seen - earlier.last_seen AS gap_seconds
FROM legs leg
LEFT JOIN legs earlier
    ON earlier.icao24 = leg.icao24
    AND earlier.last_seen BETWEEN leg.first_seen - 86400 AND leg.first_seen - 1
QUALIFY row_number() OVER (
    PARTITION BY leg.icao24, leg.arrival_airport_icao, leg.first_seen
    ORDER BY gap_seconds, previous_airport
) = 1

-- uses: arrival_collections
SELECT * EXCLUDE (was_stored)
FROM arrival_collections
QUALIFY row_number() OVER (
    PARTITION BY collected_month, icao24, arrival_airport_icao, first_seen
    ORDER BY
        collected_at DESC,
        last_seen DESC NULLS LAST,
        est_departure_airport DESC NULLS LAST,
        callsign DESC NULLS LAST
) = 1

-- uses: answered_flights
SELECT
    * EXCLUDE (response_id, item_no, run_id, fetched_at), fetched_at AS collected_at
FROM answered_flights
QUALIFY row_number() OVER (
    PARTITION BY icao24, arrival_airport_icao, first_seen
    ORDER BY
        fetched_at DESC,
        last_seen DESC NULLS LAST,
        est_departure_airport DESC NULLS LAST,
        callsign DESC NULLS LAST
) = 1

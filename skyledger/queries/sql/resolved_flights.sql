-- uses: load_arrival_history
SELECT
    icao24,
    nullif(regexp_replace(callsign, '^ +| +$', '', 'g'), '') AS clean_callsign,
    est_departure_airport,
    arrival_airport_icao,
    first_seen,
    last_seen,
    make_timestamp((last_seen + 28800) * 1000000)::DATE AS arrival_date
FROM (FROM load_arrival_history UNION ALL BY NAME FROM live_arrivals)
QUALIFY row_number() OVER (
    PARTITION BY icao24, arrival_airport_icao, first_seen
    ORDER BY
        last_seen DESC NULLS LAST,
        est_departure_airport DESC NULLS LAST,
        clean_callsign DESC NULLS LAST
) = 1

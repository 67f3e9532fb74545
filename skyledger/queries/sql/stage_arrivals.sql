-- uses: resolved_flights
SELECT
    icao24,
    clean_callsign AS callsign,
    est_departure_airport AS departure_airport_icao,
    arrival_airport_icao,
    make_timestamp(first_seen * 1000000) AS departed_at,
    make_timestamp(last_seen * 1000000) AS arrived_at
FROM resolved_flights

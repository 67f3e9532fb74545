-- uses: resolved_flights
WITH legs AS (
    FROM resolved_flights WHERE icao24 IS NOT NULL AND first_seen <= last_seen
),
landings AS (
    SELECT
        icao24,
        last_seen AS landed,
        min(arrival_airport_icao) AS airport,
        lead(last_seen) OVER (PARTITION BY icao24 ORDER BY last_seen) AS landed_again
    FROM legs
    GROUP BY icao24, last_seen
),
stays AS (
    SELECT
        airport,
        (first_seen - landed) / 60 AS minutes,
        coalesce(airport <> '' AND airport IN (est_departure_airport, icao_code), false) AS stayed,
        ident IS NOT NULL AS origin_listed
    FROM landings
    JOIN legs USING (icao24)
    LEFT JOIN airport_catalog ON ident = est_departure_airport
    WHERE first_seen > landed AND (landed_again IS NULL OR first_seen <= landed_again)
    QUALIFY row_number() OVER (
        PARTITION BY icao24, landed ORDER BY first_seen, stayed DESC, origin_listed DESC
    ) = 1
)
SELECT
    airport,
    count(*) FILTER (stayed) AS turnarounds,
    count(*) FILTER (stayed AND minutes <= 60) AS within_an_hour,
    min(minutes) FILTER (stayed) AS shortest_minutes,
    avg(minutes) FILTER (stayed) AS mean_minutes,
    count(*) FILTER (NOT stayed) AS unconfirmed,
    avg(minutes) FILTER (NOT stayed) AS unconfirmed_mean_minutes
FROM stays
WHERE stayed OR NOT origin_listed
GROUP BY ALL

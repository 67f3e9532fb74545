-- uses: resolved_flights, home_airports, known_origin_flights, congestion_history
WITH landed AS (
    SELECT
        {region: iso_region, month: date_trunc('month', arrival_date)::DATE} AS slice,
        count(*) AS total_arrivals,
        count(DISTINCT icao24) AS arriving_aircraft
    FROM resolved_flights
    LEFT JOIN home_airports ON ident = arrival_airport_icao
    GROUP BY ALL
),
known AS (
    SELECT
        {region: iso_region, month: date_trunc('month', arrival_date)::DATE} AS slice,
        count(*) AS origin_flights_total,
        avg(is_international::INTEGER) AS international_share
    FROM known_origin_flights
    LEFT JOIN home_airports ON ident = arrival_airport_icao
    GROUP BY ALL
),
crowded AS (
    SELECT
        {region: iso_region, month: date_trunc('month', snapshot_at + INTERVAL 8 HOUR)::DATE}
            AS slice,
        avg(aircraft_within_50km) AS avg_airport_congestion,
        max(aircraft_within_50km) AS peak_airport_congestion
    FROM congestion_history
    JOIN home_airports USING (ident)
    GROUP BY ALL
)
SELECT slice.region AS airport__iso_region, slice.month AS metric_time, * EXCLUDE (slice)
FROM (FROM landed FULL JOIN known USING (slice) FULL JOIN crowded USING (slice))

-- uses: home_airports, resolved_flights, arrival_origins, congestion_history
WITH large AS (
    SELECT ident FROM home_airports WHERE airport_type = 'large_airport'
),
days AS (
    SELECT DATE '2026-02-01' + step::INTEGER AS day FROM range(28) steps (step)
),
landed AS (
    SELECT
        day,
        count(*) FILTER (arrival_date = day) AS today,
        count(DISTINCT icao24) FILTER (arrival_date = day) AS aircraft,
        nullif(count(*) FILTER (arrival_date = day - 1), 0) AS yesterday,
        count(*) AS week
    FROM days
    JOIN resolved_flights ON arrival_date BETWEEN day - 6 AND day
    WHERE arrival_airport_icao IN (FROM large)
    GROUP BY day
),
answers (time_dimension, day, found) AS (
    SELECT 'arrived_at', day, MAP {'arrivals_rolling_7d': week::DOUBLE} FROM landed
    UNION ALL
    SELECT 'arrived_at', day, MAP {
        'total_arrivals': today,
        'arriving_aircraft': aircraft,
        'arrivals_dod_change': today - yesterday
    }
    FROM landed
    WHERE today > 0
    UNION ALL
    SELECT 'arrival_date', day, MAP {
        'origin_flights_total': sum(flights),
        'international_arrivals': sum(if(is_international, flights, 0)),
        'domestic_arrivals': sum(if(is_international, 0, flights)),
        'international_share': sum(if(is_international, flights, 0)) / sum(flights),
        'distinct_origin_airports': count(DISTINCT origin_ident)
    }
    FROM days
    JOIN arrival_origins ON arrival_date = day
    WHERE arrival_airport_icao IN (FROM large)
    GROUP BY day
    UNION ALL
    SELECT 'observed_at', day, MAP {
        'avg_airport_congestion': avg(aircraft_within_50km),
        'peak_airport_congestion': max(aircraft_within_50km)
    }
    FROM days
    JOIN congestion_history ON (snapshot_at + INTERVAL 8 HOUR)::DATE = day
    WHERE ident IN (FROM large)
    GROUP BY day
)
SELECT time_dimension, day, unnest(map_keys(found)) AS metric, unnest(map_values(found)) AS value
FROM answers

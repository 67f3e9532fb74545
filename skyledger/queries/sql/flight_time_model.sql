-- uses: measured_flights
SELECT
    arrival_airport_icao,
    count(*) AS flights,
    any_value(intercept) AS base_minutes,
    any_value(slope) AS minutes_per_km,
    sqrt(avg((duration - intercept - slope * km) ** 2)) AS rmse_minutes
FROM (
    SELECT
        *,
        (last_seen - first_seen) / 60 AS duration,
        regr_intercept(duration, km) OVER (PARTITION BY arrival_airport_icao) AS intercept,
        regr_slope(duration, km) OVER (PARTITION BY arrival_airport_icao) AS slope
    FROM measured_flights
    WHERE est_departure_airport <> arrival_airport_icao
        AND km IS NOT NULL
        AND last_seen - first_seen BETWEEN 600 AND 72000
)
GROUP BY ALL
HAVING count(*) >= 10 AND max(km) - min(km) >= 100

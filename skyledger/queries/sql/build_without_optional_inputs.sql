-- uses: load_arrival_history, stage_airports, home_airports, congestion_history
WITH scenarios (scenario, has_history, has_live) AS (
    VALUES
        ('all', true, true), ('live_only', false, true),
        ('history_only', true, false), ('none', false, false)
),
kept AS (
    SELECT *
    FROM (
        FROM scenarios, load_arrival_history WHERE has_history
        UNION ALL BY NAME
        FROM scenarios, live_arrivals WHERE has_live
    )
    QUALIFY row_number() OVER (
        PARTITION BY scenario, icao24, arrival_airport_icao, first_seen
        ORDER BY last_seen DESC NULLS LAST, est_departure_airport DESC NULLS LAST
    ) = 1
),
days AS (
    SELECT
        scenario,
        count(*) FILTER (last_seen >= 1772582400 - 7 * 86400) AS recent,
        count(*) FILTER (est_departure_airport IN (SELECT ident FROM stage_airports)) AS known
    FROM kept
    LEFT JOIN home_airports ON icao_code = arrival_airport_icao
    GROUP BY scenario, arrival_airport_icao, name, iata_code, floor((last_seen + 28800) / 86400)
)
SELECT
    s.scenario,
    (SELECT count(*) FROM kept WHERE kept.scenario = s.scenario) AS flights,
    coalesce(sum(recent), 0)::BIGINT AS recent_arrivals,
    count(days.scenario) AS daily_rows,
    coalesce(sum(known), 0)::BIGINT AS origin_flights,
    if(has_history, (SELECT count(*) FROM congestion_history), 0) AS congestion_rows,
    coalesce(sum(recent), 0) > 0 AS arrivals_available
FROM scenarios s
LEFT JOIN days ON days.scenario = s.scenario
GROUP BY s.scenario, has_history

SELECT
    arrival_airport_icao,
    count(*) AS flights,
    count(*) FILTER (a.collected_at < z.collected_at) AS recollected,
    count(*) FILTER (a.last_seen IS DISTINCT FROM z.last_seen) AS time_changed,
    count(*) FILTER (
        floor((a.last_seen + 28800) / 86400) IS DISTINCT FROM floor((z.last_seen + 28800) / 86400)
    ) AS date_changed,
    count(*) FILTER (
        a.est_departure_airport IS DISTINCT FROM z.est_departure_airport
    ) AS origin_changed,
    count(*) FILTER (a.collected_at - a.last_seen > 86400) AS collected_late
FROM (
    SELECT arrival_airport_icao, arg_min(h, collected_at) AS a, arg_max(h, collected_at) AS z
    FROM arrival_history h
    GROUP BY icao24, arrival_airport_icao, first_seen
)
GROUP BY ALL

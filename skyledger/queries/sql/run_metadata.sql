-- uses: resolved_flights
SELECT
    '2026-03-04 00:00:00' AS generated_at_utc,
    EXISTS (FROM resolved_flights WHERE last_seen >= 1772582400 - 7 * 86400) AS arrivals_available,
    coalesce((SELECT min(source) FROM live_states), 'unknown') AS aircraft_source

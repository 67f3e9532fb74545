-- uses: stage_airports
SELECT
    iso_country,
    kind AS airport_type,
    count(*) AS airports,
    count(*) FILTER (has_scheduled_service) AS scheduled,
    min(latitude) AS min_latitude,
    max(latitude) AS max_latitude,
    min(longitude) AS min_longitude,
    max(longitude) AS max_longitude
FROM (SELECT *, unnest([airport_type, 'all']) AS kind FROM stage_airports)
GROUP BY iso_country, kind

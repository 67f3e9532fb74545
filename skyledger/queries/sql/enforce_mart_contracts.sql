-- uses: mart_cells
WITH declared AS (
    SELECT mart, unnest(typed) AS column_name, data_type
    FROM (
        VALUES
            ('home_airports', 'int', ['airport_id', 'elevation_ft']),
            ('home_airports', 'double', ['latitude', 'longitude']),
            ('home_airports', 'boolean', ['has_scheduled_service']),
            ('home_airports', 'string', [
                'ident', 'airport_type', 'name', 'iso_region', 'municipality', 'icao_code',
                'iata_code'
            ]),
            ('airport_distances', 'double', ['distance_km']),
            ('airport_distances', 'string', [
                'airport_a', 'airport_a_name', 'airport_b', 'airport_b_name'
            ]),
            ('congestion_now', 'string', ['ident', 'name', 'iata_code', 'data_source']),
            ('congestion_now', 'timestamp', ['snapshot_at']),
            ('congestion_now', 'bigint', [
                'aircraft_within_50km', 'aircraft_on_ground', 'aircraft_airborne'
            ]),
            ('congestion_history', 'string', ['ident', 'name', 'iata_code']),
            ('congestion_history', 'timestamp', ['snapshot_at']),
            ('congestion_history', 'bigint', ['aircraft_within_50km', 'aircraft_airborne']),
            ('arrivals_7d', 'string', ['arrival_airport_icao', 'airport_name', 'iata_code']),
            ('arrivals_7d', 'bigint', ['arrivals_7d']),
            ('arrivals_7d', 'double', ['arrivals_per_day']),
            ('arrivals_7d', 'timestamp', ['earliest_arrival', 'latest_arrival']),
            ('arrivals_daily', 'string', ['arrival_airport_icao', 'airport_name', 'iata_code']),
            ('arrivals_daily', 'date', ['arrival_date']),
            ('arrivals_daily', 'bigint', ['arrivals']),
            ('arrival_origins', 'date', ['arrival_date']),
            ('arrival_origins', 'boolean', ['is_international']),
            ('arrival_origins', 'bigint', ['flights']),
            ('arrival_origins', 'string', [
                'arrival_airport_icao', 'arrival_airport_name', 'origin_ident', 'origin_name',
                'origin_country', 'origin_municipality'
            ])
    ) AS types (mart, data_type, typed)
)
SELECT
    mart,
    column_name,
    data_type,
    (mart, column_name) <> ('congestion_now', 'snapshot_at') AND column_name NOT IN (
        'iata_code', 'airport_name', 'arrival_airport_name', 'elevation_ft', 'iso_region',
        'municipality', 'has_scheduled_service', 'icao_code', 'data_source', 'earliest_arrival',
        'latest_arrival', 'origin_name', 'origin_municipality'
    ) AS required,
    coalesce(nulls_found, 0) AS null_rows,
    required AND null_rows > 0 AS violated
FROM declared
LEFT JOIN (
    SELECT mart, column_name, count(*) - count(cell) AS nulls_found FROM mart_cells GROUP BY ALL
) USING (mart, column_name)

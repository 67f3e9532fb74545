SELECT
    id::INTEGER AS airport_id,
    ident,
    type AS airport_type,
    name,
    if(isfinite(try_cast(latitude_deg AS DOUBLE)), latitude_deg::DOUBLE, NULL) AS latitude,
    if(isfinite(try_cast(longitude_deg AS DOUBLE)), longitude_deg::DOUBLE, NULL) AS longitude,
    try_cast(round(try_cast(elevation_ft AS DOUBLE)) AS INTEGER) AS elevation_ft,
    continent,
    iso_country,
    iso_region,
    municipality,
    scheduled_service = 'yes' AS has_scheduled_service,
    icao_code,
    iata_code
FROM airport_catalog
WHERE type IN ('large_airport', 'medium_airport', 'small_airport')

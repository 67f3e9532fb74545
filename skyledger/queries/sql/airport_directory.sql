-- uses: home_airports
SELECT
    ident,
    name,
    if(iata_code = '', '—', iata_code) AS iata_label,
    municipality,
    upper(airport_type[1]) || replace(airport_type[2:], '_airport', ' Airport') AS type_label
FROM home_airports

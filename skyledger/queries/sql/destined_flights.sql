-- uses: resolved_flights, home_airports
SELECT f.*, h.name AS airport_name, h.iata_code
FROM resolved_flights f
LEFT JOIN home_airports h ON h.icao_code = f.arrival_airport_icao

-- uses: stage_airports
SELECT * EXCLUDE (continent, iso_country) FROM stage_airports WHERE iso_country = 'MY'

-- uses: home_airports
SELECT * FROM home_airports WHERE has_scheduled_service

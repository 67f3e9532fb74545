-- uses: export_extracts
-- replaces: airport_catalog = refreshed_catalog
-- replaces: live_states = refreshed_states
-- replaces: live_arrivals = refreshed_arrivals
SELECT * FROM export_extracts

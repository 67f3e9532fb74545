-- uses: series_rows
-- replaces: state_history = merge_state_history
-- replaces: arrival_history = merge_arrival_history
SELECT * FROM series_rows

-- uses: series_totals
-- replaces: state_history = merge_state_history
-- replaces: arrival_history = merge_arrival_history
SELECT * FROM series_totals

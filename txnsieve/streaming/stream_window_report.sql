-- uses: batch_window_totals
SELECT * FROM batch_window_totals

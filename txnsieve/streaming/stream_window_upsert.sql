-- uses: classified_events
SELECT date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS trx_count, sum(amount) AS total_amount, min(batch_time) AS first_batch_time,
       max(batch_time) AS last_batch_time
FROM classified_events WHERE is_valid GROUP BY window_start

-- uses: classified_events
SELECT date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS trx_count, sum(amount) AS total_amount
FROM classified_events WHERE is_valid AND event_time <= batch_time GROUP BY window_start
QUALIFY window_end <= max(max(event_time)) OVER () - INTERVAL 3 MINUTE

-- uses: classified_events
SELECT batch_time, date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_label, count(*) AS trx_count, sum(amount) AS total_amount,
       sum(sum(amount)) OVER (PARTITION BY window_start ORDER BY batch_time) AS window_running_total,
       sum(count(*)) OVER (PARTITION BY batch_time)::BIGINT AS batch_trx_count,
       sum(sum(amount)) OVER (ORDER BY batch_time) AS running_total
FROM classified_events WHERE is_valid GROUP BY batch_time, window_start

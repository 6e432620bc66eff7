-- uses: classified_events
SELECT date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS trx_count, sum(amount) AS total_amount,
       sum(count(*)) OVER (ORDER BY window_start)::BIGINT AS running_count,
       sum(sum(amount)) OVER (ORDER BY window_start) AS running_total, sum(sum(amount)) OVER () AS grand_total
FROM classified_events WHERE is_valid GROUP BY window_start

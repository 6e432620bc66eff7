-- uses: stored_payments
SELECT grain, source_label, date_trunc(grain, event_time) AS window_start,
       window_start + ('1 ' || grain)::INTERVAL AS window_end, count(*) AS trx_count, sum(amount) AS total_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       sum(sum(amount)) OVER (PARTITION BY grain, source_label ORDER BY window_start) AS running_total
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM stored_payments)
GROUP BY grain, source_label, window_start

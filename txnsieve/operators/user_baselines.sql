-- uses: stored_payments
SELECT user_id, count(*) AS trx_count, avg(amount) AS mean_amount, stddev_samp(amount) AS stddev_amount
FROM stored_payments GROUP BY user_id HAVING count(*) >= 10 AND min(amount) < max(amount)

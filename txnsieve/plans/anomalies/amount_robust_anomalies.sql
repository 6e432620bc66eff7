-- uses: stored_payments
WITH centred AS (SELECT *, median(ln(amount)) OVER (PARTITION BY user_id) AS log_median FROM stored_payments)
SELECT kafka_partition, kafka_offset, user_id, amount, log_median,
       median(abs(ln(amount) - log_median)) OVER (PARTITION BY user_id) AS log_mad,
       0.6745 * (ln(amount) - log_median) / nullif(log_mad, 0) AS robust_score
FROM centred QUALIFY count(*) OVER (PARTITION BY user_id) >= 10 AND abs(robust_score) > 3.5

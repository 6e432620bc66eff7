-- uses: user_baselines
SELECT kafka_partition, kafka_offset, user_id, amount, trx_count, mean_amount, stddev_amount,
       (amount - mean_amount) / stddev_amount AS z_score
FROM stored_payments JOIN user_baselines USING (user_id) WHERE abs(z_score) > 3

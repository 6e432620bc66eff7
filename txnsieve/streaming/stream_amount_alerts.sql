-- uses: classified_events, user_baselines
SELECT kafka_partition, kafka_offset, user_id, event_time, amount, mean_amount, stddev_amount,
       (amount - mean_amount) / stddev_amount AS z_score
FROM classified_events JOIN user_baselines USING (user_id) WHERE is_valid AND abs(z_score) > 3

-- uses: stored_payments
SELECT stored_payments.*, is_anomaly AS label
FROM stored_payments JOIN amount_reviews USING (kafka_partition, kafka_offset)
WHERE is_anomaly IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY reviewed_at DESC, review_id DESC) = 1

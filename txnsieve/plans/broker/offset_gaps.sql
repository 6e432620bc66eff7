SELECT kafka_partition, lag(kafka_offset) OVER log + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       kafka_offset - first_missing AS missing_count, lag(kafka_timestamp) OVER log AT TIME ZONE 'UTC' AS before_at,
       kafka_timestamp AT TIME ZONE 'UTC' AS after_at
FROM txn_messages
WINDOW log AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0

-- The distinct stored payments with a lawful amount.
SELECT DISTINCT kafka_partition, kafka_offset, user_id, amount, event_time AT TIME ZONE 'UTC' AS event_time,
       coalesce(source, 'none') AS source_label
FROM txn_history WHERE amount BETWEEN 1 AND 10000000 AND NOT isnan(amount)

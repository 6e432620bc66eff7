-- uses: topic_texts
SELECT topic, kafka_partition, count(*) AS message_count, min(kafka_offset) AS first_offset,
       max(kafka_offset) + 1 AS end_offset, count(*) - count(value_bytes) AS null_value_count,
       coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes, min(kafka_timestamp) AS first_at,
       max(kafka_timestamp) AS last_at, sum(count(*)) OVER (PARTITION BY topic)::BIGINT AS topic_count
FROM topic_texts GROUP BY topic, kafka_partition

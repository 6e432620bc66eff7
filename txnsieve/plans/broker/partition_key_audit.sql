-- uses: screened_events
WITH keyed AS (
    SELECT *, count(DISTINCT kafka_partition) OVER (PARTITION BY kafka_key) > 1 AS is_shared,
           count(kafka_key) OVER (PARTITION BY kafka_partition, kafka_key) AS key_messages
    FROM screened_events
)
SELECT kafka_partition, count(*) AS message_count, count(*) / avg(count(*)) OVER () AS load_ratio,
       count(*) - count(kafka_key) AS keyless_count, count(*) FILTER (kafka_key <> user_id) AS mismatch_count,
       count(DISTINCT kafka_key) AS key_count, count(DISTINCT kafka_key) FILTER (is_shared) AS shared_key_count,
       first(kafka_key ORDER BY key_messages DESC, kafka_key) AS top_key, max(key_messages) AS top_key_count
FROM keyed GROUP BY kafka_partition

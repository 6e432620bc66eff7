-- uses: screened_events, latest_commits
SELECT kafka_partition, kafka_offset, committed_offset AS start_offset,
       coalesce(own_error, CASE WHEN row_number() OVER copies > 1 THEN 'DUPLICATE_EVENT' END) AS error_reason,
       if(error_reason IS NULL, 'valid', 'dlq') AS route
FROM screened_events LEFT JOIN (FROM latest_commits WHERE consumer_group = 'validator') USING (kafka_partition)
WHERE coalesce(kafka_offset >= committed_offset, true)
WINDOW copies AS (PARTITION BY batch_time, user_id, timestamp ORDER BY kafka_partition, kafka_offset)

-- uses: screened_events
SELECT kafka_partition, kafka_offset,
       coalesce(own_error, CASE WHEN row_number() OVER copies > 1 THEN 'DUPLICATE_EVENT' END) AS error_reason,
       if(error_reason IS NULL, 'valid', 'dlq') AS route,
       CASE WHEN error_reason = 'DUPLICATE_EVENT' THEN first_value(kafka_partition) OVER copies END AS first_partition,
       CASE WHEN error_reason = 'DUPLICATE_EVENT' THEN first_value(kafka_offset) OVER copies END AS first_offset
FROM screened_events
WINDOW copies AS (PARTITION BY user_id, timestamp, own_error ORDER BY batch_time, kafka_partition, kafka_offset)

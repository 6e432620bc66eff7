-- uses: classified_events
SELECT kafka_partition, kafka_offset, batch_time, copy_number,
       first_value(kafka_partition) OVER copies AS first_partition,
       first_value(kafka_offset) OVER copies AS first_offset,
       copy_number > 1 AND own_error IS NULL AS is_duplicate_event
FROM classified_events
WINDOW copies AS (PARTITION BY batch_time, user_id, timestamp ORDER BY copy_number)

-- uses: classified_events
SELECT kafka_partition, kafka_offset, kafka_timestamp, user_id, amount, event_time, source,
       event_time::DATE AS event_date
FROM classified_events WHERE is_valid

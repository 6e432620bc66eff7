-- uses: classified_events
SELECT user_id, amount, timestamp, source, kafka_timestamp, kafka_offset, kafka_partition, raw_json, event_time,
       error_reason, is_valid, route, batch_time
FROM classified_events

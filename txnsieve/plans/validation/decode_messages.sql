-- uses: screened_events
SELECT kafka_partition, kafka_offset, kafka_timestamp, raw_json, user_id, amount, timestamp, source, event_time
FROM screened_events

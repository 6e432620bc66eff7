-- uses: classified_events
SELECT kafka_partition, kafka_offset, route, error_reason, amount, 1::BIGINT AS copies FROM classified_events

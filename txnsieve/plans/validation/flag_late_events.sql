-- uses: screened_events
SELECT kafka_partition, kafka_offset, batch_time, delay_seconds, is_late, own_error AS error_reason FROM screened_events

-- uses: screened_events
SELECT kafka_partition, kafka_offset, field_error AS error_reason, field_error IS NULL AS is_valid FROM screened_events

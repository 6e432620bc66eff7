-- uses: screened_events
SELECT kafka_partition, kafka_offset, if(own_error IS NULL, 'transactions_valid', 'transactions_dlq') AS topic,
       user_id AS message_key, own_error AS error_reason
FROM screened_events

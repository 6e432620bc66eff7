-- uses: classify_messages
SELECT * EXCLUDE (batch_time) REPLACE (date_trunc('millisecond', kafka_timestamp) AS kafka_timestamp)
FROM classify_messages

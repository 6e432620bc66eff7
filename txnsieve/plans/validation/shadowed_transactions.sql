-- uses: classified_events
SELECT user_id, timestamp, kafka_partition, kafka_offset, amount,
       first_value(error_reason) OVER (PARTITION BY user_id, timestamp, batch_time ORDER BY copy_number)
           AS blocking_reason,
       count(*) OVER payment AS copies
FROM classified_events
WINDOW payment AS (PARTITION BY user_id, timestamp)
QUALIFY error_reason = 'DUPLICATE_EVENT' AND NOT bool_or(is_valid) OVER payment
    AND row_number() OVER (PARTITION BY user_id, timestamp, error_reason ORDER BY batch_time, copy_number) = 1

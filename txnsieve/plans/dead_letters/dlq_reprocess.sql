-- uses: dlq_apply_fixes
WITH accepted AS (SELECT * FROM decode_sink_messages WHERE route = 'valid' AND is_readable), timed AS (
    SELECT *, {{event_time}} AS event_time, {{batch_time}} AS batch_time
    FROM dlq_apply_fixes NATURAL JOIN (SELECT kafka_partition, kafka_offset, kafka_timestamp FROM dead_letters)
), checked AS (
    SELECT *, coalesce({{field_error}}, CASE
        WHEN event_time < batch_time - INTERVAL 3 MINUTE THEN 'LATE_EVENT'
        WHEN [kafka_partition, kafka_offset] IN (SELECT [kafka_partition, kafka_offset] FROM accepted)
          OR EXISTS (FROM accepted WHERE accepted.user_id = timed.user_id AND accepted.timestamp = timed.timestamp)
            THEN 'DUPLICATE_EVENT' END) AS fault
    FROM timed
)
SELECT kafka_partition, kafka_offset, user_id, amount, event_time, source, old_reason,
       coalesce(fault, CASE WHEN row_number() OVER copies > 1 THEN 'DUPLICATE_EVENT' END) AS new_reason,
       new_reason IS NULL AS is_recovered
FROM checked
WINDOW copies AS (PARTITION BY user_id, timestamp, fault ORDER BY kafka_partition, kafka_offset)

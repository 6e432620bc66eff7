-- uses: decode_sink_messages
WITH copies AS (
    SELECT * REPLACE (event_time AT TIME ZONE 'UTC' AS event_time, kafka_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp),
           false AS is_incoming
    FROM txn_history
    UNION ALL BY NAME
    SELECT *, true AS is_incoming FROM decode_sink_messages
    WHERE route = 'valid' AND is_readable AND user_id IS NOT NULL AND amount IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, event_time, amount, source, kafka_timestamp, kafka_partition, kafka_offset,
       CASE WHEN NOT is_incoming THEN 'kept' WHEN bool_and(is_incoming) OVER payment THEN 'inserted' ELSE 'updated'
       END AS merge_action
FROM copies
WINDOW payment AS (PARTITION BY user_id, event_time)
QUALIFY row_number() OVER (
    payment ORDER BY kafka_timestamp, kafka_partition, kafka_offset, is_incoming, sink_partition, sink_offset
) = 1

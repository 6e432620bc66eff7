-- uses: settled_origins
SELECT kafka_partition, kafka_offset, route, written_at, user_id, amount, event_time, error_reason, valid_copies,
       dlq_copies, valid_copies > 0 AND dlq_copies > 0 AS is_conflict
FROM settled_origins

-- uses: decode_sink_messages
-- The first copy of every readable dead letter.
SELECT *, coalesce(error_reason, 'UNKNOWN') AS reason, count(*) OVER origin AS copy_count
FROM decode_sink_messages WHERE is_readable AND route = 'dlq'
WINDOW origin AS (PARTITION BY kafka_partition, kafka_offset)
QUALIFY row_number() OVER (origin ORDER BY written_at, sink_partition, sink_offset) = 1

-- uses: decode_sink_messages
-- The first delivered copy of every input message.
SELECT *, count(*) FILTER (route = 'valid') OVER origin AS valid_copies,
       count(*) FILTER (route = 'dlq') OVER origin AS dlq_copies
FROM decode_sink_messages WHERE is_readable
WINDOW origin AS (PARTITION BY kafka_partition, kafka_offset)
QUALIFY row_number() OVER (origin ORDER BY written_at, route DESC, sink_partition, sink_offset) = 1

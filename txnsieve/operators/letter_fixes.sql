-- uses: decode_sink_messages
-- Each distinct fix with the origin of the letter that it names.
SELECT DISTINCT kafka_partition, kafka_offset, fix_id, submitted_at AT TIME ZONE 'UTC' AS submitted_at,
       new_user_id, new_amount, new_timestamp, new_source
FROM dlq_fixes JOIN decode_sink_messages ON sink_partition = dlq_partition AND sink_offset = dlq_offset
WHERE is_readable AND route = 'dlq'

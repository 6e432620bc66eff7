-- uses: classified_events
SELECT user_id, count(*) FILTER (is_valid) AS trx_count, coalesce(sum(amount) FILTER (is_valid), 0) AS total_amount,
       count(error_reason) AS rejected_count, max(event_time) FILTER (is_valid) AS last_event_time,
       last(amount ORDER BY event_time, batch_time, kafka_partition, kafka_offset) FILTER (is_valid) AS last_amount
FROM classified_events WHERE error_reason IS DISTINCT FROM 'MISSING_USER_ID' GROUP BY user_id

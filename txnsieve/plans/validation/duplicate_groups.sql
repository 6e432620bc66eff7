-- uses: classified_events
SELECT user_id, timestamp, count(*) AS copies, count(DISTINCT batch_time) AS batch_count,
       date_diff('second', min(batch_time), max(batch_time)) AS span_seconds,
       first(amount ORDER BY batch_time, copy_number) AS first_amount,
       count(DISTINCT amount) > 1 AS amounts_differ, count(DISTINCT [source]) > 1 AS sources_differ,
       count(*) FILTER (is_valid) AS accepted_copies,
       coalesce(list_sum((list(amount ORDER BY batch_time) FILTER (is_valid))[2:]), 0) AS overcounted_amount
FROM classified_events WHERE field_error IS NULL
GROUP BY user_id, timestamp HAVING count(*) > 1

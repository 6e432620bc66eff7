-- uses: classified_events
SELECT row_number() OVER (ORDER BY batch_time) - 1 AS batch_id, batch_time, count(*) AS total_count,
       count(*) FILTER (is_valid) AS valid_count, count(error_reason) AS invalid_count,
       count(*) FILTER (error_reason = 'LATE_EVENT') AS late_count,
       count(*) FILTER (error_reason = 'DUPLICATE_EVENT') AS duplicate_count,
       count(DISTINCT date_trunc('minute', event_time)) FILTER (is_valid) AS window_count
FROM classified_events GROUP BY batch_time

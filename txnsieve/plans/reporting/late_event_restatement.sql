-- uses: classified_events
WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, timestamp ORDER BY batch_time, copy_number) = 1 AS is_correct
    FROM classified_events WHERE field_error IS NULL
)
SELECT date_trunc('minute', event_time) AS window_start, count(*) FILTER (is_valid) AS published_count,
       coalesce(sum(amount) FILTER (is_valid), 0) AS published_amount,
       count(*) FILTER (is_correct AND NOT is_valid) AS added_count,
       count(*) FILTER (is_valid AND NOT is_correct) AS removed_count,
       count(*) FILTER (is_correct) AS restated_count, sum(amount) FILTER (is_correct) AS restated_amount
FROM judged GROUP BY window_start HAVING added_count + removed_count > 0

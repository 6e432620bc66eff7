WITH ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY user_id, event_time ORDER BY kafka_timestamp, kafka_partition, kafka_offset
           ) = 1 AS is_kept
    FROM txn_history
)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS rows_before,
       count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS reloaded_rows,
       count(DISTINCT (kafka_partition, kafka_offset)) - count(*) FILTER (is_kept) AS resent_rows,
       count(*) FILTER (is_kept) AS rows_after,
       coalesce(sum(amount) FILTER (is_kept AND amount BETWEEN 1 AND 10000000 AND NOT isnan(amount)), 0) AS amount_after
FROM ranked GROUP BY event_date

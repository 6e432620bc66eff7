-- uses: screened_events
-- The input messages with their final verdicts.
SELECT *,
       row_number() OVER (
           PARTITION BY batch_time, user_id, timestamp ORDER BY kafka_partition, kafka_offset
       ) AS copy_number,
       coalesce(own_error, CASE WHEN copy_number > 1 THEN 'DUPLICATE_EVENT' END) AS error_reason,
       error_reason IS NULL AS is_valid,
       CASE WHEN is_valid THEN 'valid' ELSE 'dlq' END AS route
FROM screened_events

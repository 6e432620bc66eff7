-- uses: classified_events
WITH checked AS (
    SELECT *, coalesce(field_error, CASE WHEN source IS NULL THEN 'INVALID_SOURCE' END, own_error) AS fault
    FROM classified_events
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY user_id, timestamp, fault ORDER BY batch_time, kafka_partition, kafka_offset
           ) AS place,
           coalesce(fault, CASE WHEN place > 1 THEN 'DUPLICATE_EVENT' END) AS strict_reason
    FROM checked
)
SELECT kafka_partition, kafka_offset, strict_reason AS error_reason, ranked.error_reason AS default_reason,
       strict_reason IS DISTINCT FROM ranked.error_reason AS is_changed
FROM ranked

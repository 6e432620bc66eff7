WITH log_ends AS (
    SELECT DISTINCT kafka_partition, kafka_timestamp AS committed_at,
           max(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_timestamp) + 1 AS end_offset
    FROM txn_messages
)
SELECT consumer_group, kafka_partition, committed_at AT TIME ZONE 'UTC' AS committed_at, committed_offset, end_offset,
       greatest(end_offset - committed_offset, 0) AS offset_lag,
       committed_offset - lag(committed_offset) OVER reader AS offset_change,
       coalesce(offset_change < 0, false) AS is_rewind
FROM (SELECT DISTINCT * FROM consumer_commits) ASOF LEFT JOIN log_ends USING (kafka_partition, committed_at)
WINDOW reader AS (PARTITION BY consumer_group, kafka_partition ORDER BY committed_at, committed_offset)

WITH passes AS (
    SELECT DISTINCT consumer_group, kafka_partition, committed_offset,
           min(committed_at) OVER (PARTITION BY consumer_group, kafka_partition ORDER BY committed_offset DESC)
               AS consumed_at
    FROM consumer_commits
), judged AS (
    SELECT owed.*, CASE
        WHEN consumed_at <= kafka_timestamp + INTERVAL 1 HOUR THEN 'in time'
        WHEN kafka_timestamp + INTERVAL 1 HOUR < (SELECT max(kafka_timestamp) FROM txn_messages) THEN 'expired'
        ELSE 'pending' END AS fate
    FROM (FROM txn_messages, (SELECT DISTINCT consumer_group FROM consumer_commits)) AS owed
    ASOF LEFT JOIN passes ON owed.consumer_group = passes.consumer_group
        AND owed.kafka_partition = passes.kafka_partition AND kafka_offset < committed_offset
)
SELECT consumer_group, kafka_partition, count(*) FILTER (fate = 'in time') AS in_time_count,
       count(*) FILTER (fate = 'expired') AS expired_count, count(*) FILTER (fate = 'pending') AS pending_count,
       min(kafka_offset) FILTER (fate = 'expired') AS first_expired_offset
FROM judged GROUP BY ALL

-- uses: latest_commits
SELECT consumer_group, kafka_partition, committed_offset, committed_at, max(kafka_offset) + 1 AS end_offset,
       greatest(max(kafka_offset) + 1 - coalesce(committed_offset, min(kafka_offset)), 0) AS offset_lag,
       count(*) FILTER (coalesce(kafka_offset >= committed_offset, true)) AS pending_messages,
       min(kafka_timestamp) FILTER (coalesce(kafka_offset >= committed_offset, true)) AT TIME ZONE 'UTC'
           AS oldest_pending_at
FROM (FROM txn_messages, (SELECT DISTINCT consumer_group FROM consumer_commits))
LEFT JOIN latest_commits USING (consumer_group, kafka_partition)
GROUP BY consumer_group, kafka_partition, committed_offset, committed_at

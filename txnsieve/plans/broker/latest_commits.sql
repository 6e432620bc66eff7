SELECT * REPLACE (committed_at AT TIME ZONE 'UTC' AS committed_at) FROM consumer_commits
QUALIFY row_number() OVER (
    PARTITION BY consumer_group, kafka_partition ORDER BY committed_at DESC, committed_offset DESC
) = 1

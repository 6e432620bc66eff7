-- uses: settled_origins
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) FILTER (dlq_copies = 0) AS valid_only, count(*) FILTER (valid_copies = 0) AS dlq_only,
       count(*) FILTER (valid_copies > 0 AND dlq_copies > 0) AS in_both,
       coalesce(sum(gap), 0)::BIGINT AS missing_count, coalesce(max(gap), 0) AS longest_gap,
       sum(valid_copies + dlq_copies - 1)::BIGINT AS surplus_copies
FROM (
    SELECT *, kafka_offset - 1 - lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS gap
    FROM settled_origins
)
GROUP BY kafka_partition

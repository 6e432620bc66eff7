-- uses: rule_table_validation
SELECT other.rule_set, coalesce(in_force.error_reason, 'VALID') AS current_outcome,
       coalesce(other.error_reason, 'VALID') AS new_outcome, count(*) AS message_count,
       count(DISTINCT user_id) AS user_count,
       coalesce(sum(amount) FILTER (isfinite(amount) AND amount > 0), 0) AS total_amount
FROM rule_table_validation AS other
JOIN rule_table_validation AS in_force USING (kafka_partition, kafka_offset)
JOIN screened_events USING (kafka_partition, kafka_offset)
WHERE in_force.rule_set = 'current' AND other.rule_set <> 'current'
GROUP BY ALL

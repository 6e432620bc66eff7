-- uses: dead_letters, letter_fixes
WITH patches AS (
    SELECT kafka_partition, kafka_offset, count(*) AS fixes, min(submitted_at) AS first_fixed_at,
           any_value(COLUMNS('new_.*') ORDER BY submitted_at DESC, fix_id DESC)
    FROM letter_fixes GROUP BY kafka_partition, kafka_offset
)
SELECT kafka_partition, kafka_offset, coalesce(new_user_id, user_id) AS user_id, coalesce(new_amount, amount) AS amount,
       coalesce(new_timestamp, timestamp) AS timestamp, coalesce(new_source, source) AS source, reason AS old_reason,
       written_at, coalesce(fixes, 0) AS fix_count, first_fixed_at
FROM dead_letters LEFT JOIN patches USING (kafka_partition, kafka_offset)

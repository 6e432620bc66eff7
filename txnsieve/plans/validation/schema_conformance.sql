-- uses: topic_members
WITH payloads AS (SELECT * FROM topic_members WHERE topic = 'transactions'), fits AS (
    SELECT kafka_partition, kafka_offset, schema_version,
           count(*) FILTER (is_required AND members[field_name].text IS NULL)::INTEGER AS missing_count,
           count(*) FILTER (members[field_name].json_type NOT IN ('null', json_type))::INTEGER AS mistyped_count,
           (max(cardinality(members)) - count(members[field_name]))::INTEGER AS unknown_count
    FROM payloads, payload_schemas WHERE members IS NOT NULL GROUP BY ALL
), best AS (
    SELECT *, missing_count + mistyped_count + unknown_count AS problems FROM fits
    QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY problems, schema_version DESC) = 1
)
SELECT kafka_partition, kafka_offset, schema_version, missing_count, mistyped_count, unknown_count,
       coalesce(problems = 0, false) AS conforms
FROM payloads LEFT JOIN best USING (kafka_partition, kafka_offset)

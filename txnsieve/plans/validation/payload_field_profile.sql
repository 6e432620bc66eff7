-- uses: topic_members
WITH objects AS (SELECT * FROM topic_members WHERE topic = 'transactions' AND members IS NOT NULL)
SELECT member.key AS field_name, member.value.json_type AS json_type, count(*) AS message_count,
       count(*) / (SELECT count(*) FROM objects) AS message_share,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
       field_name IN ('user_id', 'amount', 'timestamp', 'source') AS is_declared
FROM (SELECT kafka_timestamp, unnest(map_entries(members)) AS member FROM objects)
GROUP BY field_name, json_type

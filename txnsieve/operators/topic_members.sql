-- uses: topic_texts
-- Every message with a map of its top-level JSON members, null if it is no object. The last of a name counts.
WITH objects AS (
    SELECT *, CASE WHEN try(json_type(raw_json)) = 'OBJECT' THEN raw_json END AS object_text FROM topic_texts
), typed AS (
    SELECT topic, kafka_partition, kafka_offset, member.key AS name, member.value ->> '$' AS text,
           CASE member.type WHEN 'VARCHAR' THEN 'string'
                            WHEN 'UBIGINT' THEN 'number' WHEN 'BIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                            ELSE lower(member.type) END AS json_type
    FROM objects, json_each(object_text) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY topic, kafka_partition, kafka_offset, member.key)
), gathered AS (
    SELECT topic, kafka_partition, kafka_offset, map_from_entries(list((name, {
               json_type: json_type,
               text: text,
               number: CASE WHEN json_type = 'number' OR text IN ('NaN', 'Infinity', '-Infinity') THEN text::DOUBLE END,
               digits: CASE WHEN json_type = 'number' AND text SIMILAR TO '-?[0-9]+' THEN text END
           }))) AS members
    FROM typed GROUP BY ALL
)
SELECT objects.* EXCLUDE (object_text), CASE WHEN object_text IS NOT NULL THEN coalesce(members, MAP {}) END AS members
FROM objects LEFT JOIN gathered USING (topic, kafka_partition, kafka_offset)

-- uses: topic_members
WITH decoded AS (
    SELECT topic[14:] AS route, kafka_partition AS sink_partition, kafka_offset AS sink_offset,
           kafka_timestamp AS written_at, members['user_id'].text AS user_id, members['amount'].number AS amount,
           members['timestamp'].text AS timestamp, members['source'].text AS source,
           try_strptime(members['kafka_timestamp'].text, '%Y-%m-%dT%H:%M:%S.%gZ') AS kafka_timestamp,
           try_cast(members['kafka_offset'].digits AS BIGINT) AS kafka_offset,
           try_cast(members['kafka_partition'].digits AS INTEGER) AS kafka_partition,
           members['raw_json'].text AS raw_json,
           try_strptime(members['event_time'].text, '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time,
           members['error_reason'].text AS error_reason,
           CASE WHEN members['is_valid'].json_type = 'boolean' THEN members['is_valid'].text = 'true' END AS is_valid
    FROM topic_members WHERE topic <> 'transactions'
)
SELECT *, kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL AND kafka_timestamp IS NOT NULL AS is_readable
FROM decoded

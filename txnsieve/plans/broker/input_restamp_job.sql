-- uses: screened_events
WITH shifted AS (
    SELECT *, TIMESTAMP '2030-01-01' - date_trunc('minute', min(kafka_timestamp) OVER ()) AS shift,
           year(event_time + shift) <= 9999 AND contains(raw_json, timestamp) AS is_moved
    FROM screened_events
)
SELECT kafka_partition, kafka_offset, kafka_timestamp + shift AS kafka_timestamp, kafka_key,
       if(is_moved, replace(raw_json, timestamp, strftime(event_time + shift, '%Y-%m-%dT%H:%M:%SZ')), raw_json)
           AS raw_json,
       if(is_moved, event_time + shift, event_time) AS event_time, value_bytes
FROM shifted

-- uses: dead_letters, letter_fixes
WITH accepted AS (SELECT * FROM decode_sink_messages WHERE route = 'valid' AND is_readable), runs AS (
    SELECT 1 AS run_number, date_trunc('day', max(submitted_at AT TIME ZONE 'UTC'))::TIMESTAMP AS known_before
    FROM dlq_fixes
    UNION ALL SELECT 2, TIMESTAMP 'infinity'
), patches AS (
    SELECT run_number, kafka_partition, kafka_offset,
           any_value(COLUMNS('new_.*') ORDER BY submitted_at DESC, fix_id DESC)
    FROM letter_fixes JOIN runs ON submitted_at < known_before GROUP BY run_number, kafka_partition, kafka_offset
), patched AS (
    SELECT run_number, kafka_partition, kafka_offset, kafka_timestamp, raw_json,
           coalesce(new_user_id, user_id) AS user_id, coalesce(new_amount, amount) AS amount,
           coalesce(new_timestamp, timestamp) AS timestamp, coalesce(new_source, source) AS source
    FROM (SELECT *, unnest([1, 2]) AS run_number FROM dead_letters)
    LEFT JOIN patches USING (run_number, kafka_partition, kafka_offset)
), passing AS (
    SELECT * FROM (SELECT *, {{event_time}} AS event_time FROM patched)
    ANTI JOIN accepted AS origins USING (kafka_partition, kafka_offset)
    ANTI JOIN accepted AS payments USING (user_id, timestamp)
    WHERE {{field_error}} IS NULL AND event_time >= {{batch_time}} - INTERVAL 3 MINUTE
), first_run AS (
    SELECT * FROM passing WHERE run_number = 1
    QUALIFY row_number() OVER (PARTITION BY user_id, timestamp ORDER BY kafka_partition, kafka_offset) = 1
), second_run AS (
    SELECT * FROM passing
    ANTI JOIN first_run AS origins USING (kafka_partition, kafka_offset)
    ANTI JOIN first_run AS payments USING (user_id, timestamp)
    WHERE passing.run_number = 2
    QUALIFY row_number() OVER (PARTITION BY user_id, timestamp ORDER BY kafka_partition, kafka_offset) = 1
)
SELECT kafka_partition, kafka_offset, run_number,
       format('{{"user_id":{},"amount":{},"timestamp":{},{}"kafka_timestamp":{},"kafka_offset":{},'
              || '"kafka_partition":{},{}"event_time":{},"is_valid":true}}',
              to_json(user_id)::VARCHAR, if(amount = 1e7, '1.0E7', amount::VARCHAR), to_json(timestamp)::VARCHAR,
              coalesce('"source":' || to_json(source) || ',', ''),
              strftime(kafka_timestamp, '"%Y-%m-%dT%H:%M:%S.%gZ"'), kafka_offset, kafka_partition,
              coalesce('"raw_json":' || to_json(raw_json) || ',', ''),
              strftime(event_time, '"%Y-%m-%dT%H:%M:%S.%gZ"')) AS json_value
FROM (FROM first_run UNION ALL FROM second_run)

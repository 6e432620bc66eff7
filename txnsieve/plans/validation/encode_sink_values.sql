-- uses: classified_events
WITH spelled AS (
    SELECT *, trim(regexp_replace(amount::VARCHAR, 'e.*|[-.]', '', 'g'), '0') AS digits,
           CASE WHEN isnan(amount) THEN '"NaN"'
                WHEN isinf(amount) THEN if(amount > 0, '"Infinity"', '"-Infinity"')
                WHEN amount = 0 OR (abs(amount) >= 0.001 AND abs(amount) < 1e7) THEN amount::VARCHAR
                ELSE if(amount < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                     || 'E' || split_part(printf('%.14e', amount), 'e', 2)::INTEGER END AS amount_json
    FROM classified_events
)
SELECT kafka_partition, kafka_offset, 'transactions_' || route AS topic,
       '{' || concat_ws(',',
           '"user_id":' || to_json(user_id),
           '"amount":' || amount_json,
           '"timestamp":' || to_json(timestamp),
           '"source":' || to_json(source),
           '"kafka_timestamp":' || strftime(kafka_timestamp, '"%Y-%m-%dT%H:%M:%S.%gZ"'),
           '"kafka_offset":' || kafka_offset,
           '"kafka_partition":' || kafka_partition,
           '"raw_json":' || to_json(raw_json),
           '"event_time":' || strftime(event_time, '"%Y-%m-%dT%H:%M:%S.%gZ"'),
           '"error_reason":' || to_json(error_reason),
           '"is_valid":' || is_valid) || '}' AS json_value
FROM spelled

-- uses: screened_events
WITH tested AS (
    SELECT kafka_partition, kafka_offset, rule_set, priority, rule_id, error_code,
           CASE field_name WHEN 'user_id' THEN user_id WHEN 'timestamp' THEN timestamp WHEN 'source' THEN source
           END AS text,
           CASE WHEN check_kind = 'range' AND field_name = 'amount' THEN amount
                WHEN check_kind = 'length' THEN length(text) END AS size,
           CASE WHEN check_kind = 'one_of'
                    THEN text IS NOT NULL AND NOT coalesce(list_contains(allowed_values, text), false)
                WHEN check_kind <> 'required' THEN isnan(size) OR size < min_value OR size > max_value
                WHEN field_name = 'amount' THEN amount IS NULL
                WHEN field_name = 'event_time' THEN event_time IS NULL
                WHEN field_name IN ('user_id', 'timestamp', 'source') THEN coalesce(trim(text, ' '), '') = ''
           END AS fails
    FROM screened_events, validation_rules
)
SELECT kafka_partition, kafka_offset, rule_set,
       first(rule_id ORDER BY priority, rule_id) FILTER (fails) AS rule_id,
       first(error_code ORDER BY priority, rule_id) FILTER (fails) AS error_reason
FROM tested GROUP BY kafka_partition, kafka_offset, rule_set

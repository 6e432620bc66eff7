-- uses: classified_events
SELECT date_trunc('minute', kafka_timestamp) AS arrival_minute, coalesce(error_reason, 'VALID') AS outcome,
       count(*) AS message_count, coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes,
       max(delay_seconds) AS max_delay_seconds,
       sum(count(*)) OVER (PARTITION BY outcome ORDER BY arrival_minute)::BIGINT AS cumulative_count
FROM classified_events GROUP BY arrival_minute, outcome

-- uses: dead_letters
SELECT error_reason,
       if(error_reason = 'INVALID_SOURCE', bad_value, translate(bad_value, '012345678', '999999999')) AS value_pattern,
       count(*) AS letter_count, count(DISTINCT user_id) AS user_count, min(bad_value) AS example,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM (SELECT *, coalesce(if(error_reason = 'INVALID_SOURCE', source, timestamp), '') AS bad_value FROM dead_letters)
WHERE error_reason IN ('INVALID_TIMESTAMP_FORMAT', 'INVALID_SOURCE') GROUP BY ALL

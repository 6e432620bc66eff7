-- uses: screened_events
WITH tested AS (
    SELECT [code FOR code IN [
        CASE WHEN coalesce(trim(user_id, ' '), '') = '' THEN 'MISSING_USER_ID' END,
        CASE WHEN amount IS NULL THEN 'MISSING_AMOUNT' END,
        CASE WHEN coalesce(trim(timestamp, ' '), '') = '' THEN 'MISSING_TIMESTAMP'
             WHEN event_time IS NULL THEN 'INVALID_TIMESTAMP_FORMAT' END,
        CASE WHEN amount NOT BETWEEN 1 AND 10000000 THEN 'INVALID_AMOUNT_RANGE' END,
        CASE WHEN source NOT IN ('mobile', 'web', 'pos') THEN 'INVALID_SOURCE' END,
        CASE WHEN is_late THEN 'LATE_EVENT' END
    ] IF code IS NOT NULL] AS codes
    FROM screened_events
)
SELECT if(len(codes) = 0, 'NONE', array_to_string(codes, '+')) AS violations, len(codes)::INTEGER AS violation_count,
       count(*) AS message_count, count(*) / (SELECT count(*) FROM tested) AS message_share
FROM tested GROUP BY codes

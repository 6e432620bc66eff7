-- uses: classified_events
WITH events AS (SELECT *, date_trunc('minute', kafka_timestamp) AS minute FROM classified_events), bad AS (
    SELECT minute, minute - to_minutes(row_number() OVER (ORDER BY minute)) AS incident
    FROM events GROUP BY minute HAVING count(*) >= 5 AND 2 * count(error_reason) > count(*)
), during AS (
    SELECT *, count(error_reason) OVER (PARTITION BY incident, error_reason) AS reason_count
    FROM events JOIN bad USING (minute)
)
SELECT min(minute) AS incident_start, max(minute) + INTERVAL 1 MINUTE AS incident_end, count(*) AS message_count,
       count(error_reason) AS rejected_count, first(error_reason ORDER BY reason_count DESC, error_reason) AS top_reason,
       max(reason_count) AS top_reason_count,
       count(DISTINCT user_id) FILTER (error_reason <> 'MISSING_USER_ID') AS affected_users
FROM during GROUP BY incident

-- uses: classified_events
SELECT kafka_timestamp::DATE AS arrival_date, coalesce(error_reason, 'VALID') AS outcome, route,
       count(*) AS message_count, count(DISTINCT user_id) AS user_count, sum(amount) FILTER (is_valid) AS total_amount
FROM classified_events GROUP BY ALL

-- uses: settled_origins
WITH users AS (
    SELECT user_id, count(*) AS messages, count(*) FILTER (route = 'valid') AS valid_count
    FROM settled_origins WHERE trim(user_id, ' ') <> '' GROUP BY user_id
), letters AS (
    SELECT coalesce(error_reason, 'UNKNOWN') AS reason, user_id, count(*) AS letter_count
    FROM settled_origins WHERE route = 'dlq' GROUP BY ALL
)
SELECT reason, row_number() OVER (PARTITION BY reason ORDER BY letter_count DESC, user_id)::INTEGER AS user_rank,
       user_id, letter_count, valid_count, letter_count / messages AS reason_rate
FROM letters JOIN users USING (user_id) QUALIFY user_rank <= 10

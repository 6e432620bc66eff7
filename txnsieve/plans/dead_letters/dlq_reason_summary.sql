-- uses: dead_letters
SELECT date_trunc('hour', written_at) AS written_hour, reason, count(*) AS letter_count,
       sum(copy_count)::BIGINT AS copy_count, count(DISTINCT user_id) FILTER (trim(user_id, ' ') <> '') AS user_count,
       coalesce(sum(amount) FILTER (amount BETWEEN 1 AND 10000000), 0) AS held_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY written_hour) AS hour_share
FROM dead_letters GROUP BY written_hour, reason

-- uses: stored_payments
WITH RECURSIVE stages AS (
    SELECT user_id, count(*) AS n, 0 AS clips, list(amount) AS kept FROM stored_payments GROUP BY user_id HAVING n >= 10
    UNION ALL
    SELECT user_id, n, clips + 1, [x FOR x IN kept IF abs(x - mean) <= 3 * deviation * (1 + 1e-12)] AS survivors
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM stages)
    WHERE clips <= 10 AND list_min(kept) < list_max(kept) AND len(survivors) < len(kept)
)
SELECT user_id, clips AS rounds, len(kept) AS kept_count, n - len(kept) AS removed_count, list_avg(kept) AS mean_amount,
       list_stddev_samp(kept) AS stddev_amount, list_min(kept) AS min_amount, list_max(kept) AS max_amount,
       max(clips) OVER (PARTITION BY user_id) <= 10 AS is_converged
FROM stages QUALIFY clips = least(10, max(clips) OVER (PARTITION BY user_id))

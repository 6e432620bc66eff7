-- uses: dlq_apply_fixes
WITH aged AS (
    SELECT *, CASE WHEN fix_count = 0 THEN max(greatest(written_at, first_fixed_at)) OVER () - written_at END AS age
    FROM dlq_apply_fixes
)
SELECT old_reason, count(*) AS letter_count, count(first_fixed_at) AS fixed_count,
       count(*) FILTER (age < INTERVAL 1 HOUR) AS open_under_1h,
       count(*) FILTER (age >= INTERVAL 1 HOUR AND age < INTERVAL 24 HOUR) AS open_1h_to_24h,
       count(*) FILTER (age >= INTERVAL 24 HOUR) AS open_from_24h,
       min(written_at) FILTER (fix_count = 0) AS oldest_open_at,
       median(epoch_us(first_fixed_at) - epoch_us(written_at)) / 1e6 AS median_fix_seconds
FROM aged GROUP BY old_reason

-- uses: window_running_totals
WITH minutes AS (
    SELECT unnest(generate_series(date_trunc('minute', min(kafka_timestamp)), max(kafka_timestamp), INTERVAL 1 MINUTE))
               AS window_start
    FROM screened_events
), series AS (
    SELECT window_start, coalesce(trx_count, 0) AS trx_count, coalesce(total_amount, 0) AS total_amount
    FROM minutes LEFT JOIN window_running_totals USING (window_start)
)
SELECT *, avg(total_amount) OVER hour_before AS baseline_mean,
       stddev_samp(total_amount) OVER hour_before AS baseline_stddev,
       (total_amount - baseline_mean) / baseline_stddev AS z_score
FROM series
WINDOW hour_before AS (ORDER BY window_start ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER hour_before = 60 AND count(DISTINCT total_amount) OVER hour_before > 1 AND abs(z_score) > 3

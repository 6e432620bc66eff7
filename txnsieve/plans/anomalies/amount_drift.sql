-- uses: stored_payments, classified_events
WITH both_sides AS (
    SELECT source_label, amount, false AS is_live FROM stored_payments
    UNION ALL SELECT coalesce(source, 'none'), amount, true FROM classified_events WHERE is_valid
), bins AS (
    SELECT source_label, count(*) FILTER (NOT is_live) AS stored_count, count(*) FILTER (is_live) AS live_count,
           avg(amount) FILTER (NOT is_live) AS stored_mean, avg(amount) FILTER (is_live) AS live_mean,
           (count(*) FILTER (NOT is_live AND amount >= low AND amount < 2 * low) + 1) / (stored_count + 24) AS stored,
           (count(*) FILTER (is_live AND amount >= low AND amount < 2 * low) + 1) / (live_count + 24) AS live
    FROM (SELECT *, 1 << unnest(range(24)) AS low FROM both_sides) GROUP BY source_label, low
)
SELECT source_label, stored_count, live_count, max(stored_mean) AS stored_mean, max(live_mean) AS live_mean,
       sum((live - stored) * ln(live / stored)) AS stability_index
FROM bins WHERE stored_count > 0 AND live_count > 0 GROUP BY ALL

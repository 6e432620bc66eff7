-- uses: labelled_payments, user_baselines
WITH scored AS (
    SELECT label, coalesce(abs(amount - mean_amount) / stddev_amount, 0) AS deviations
    FROM labelled_payments LEFT JOIN user_baselines USING (user_id)
)
SELECT tenths::INTEGER AS threshold_tenths,
       count(*) FILTER (deviations > tenths / 10 AND label) AS true_positives,
       count(*) FILTER (deviations > tenths / 10 AND NOT label) AS false_positives,
       count(*) FILTER (deviations <= tenths / 10 AND label) AS false_negatives,
       count(*) FILTER (deviations <= tenths / 10 AND NOT label) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS alert_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS alert_recall
FROM range(10, 51, 5) AS thresholds(tenths) LEFT JOIN scored ON true GROUP BY tenths

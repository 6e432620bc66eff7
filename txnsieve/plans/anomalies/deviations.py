"""Z-score outlier detection for payment amounts and window totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    stddev_samp,
    struct,
    timestamp_seconds,
    try_divide,
    zeroifnull,
)

from txnsieve.functions.times import DAY, MINUTE, floor_div, period_number
from txnsieve.operators.baselines import (
    MAX_Z_SCORE,
    labelled_payments,
    stored_payments,
    compute_user_baselines,
    z_score,
)
from txnsieve.operators.lookup import LookupTable
from txnsieve.plans.reporting.totals import window_totals
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sources.tables import read_payloads, read_table
from txnsieve.workspace import materialize


def find_amount_outliers(
    history: DataFrame, max_z_score: float = MAX_Z_SCORE
) -> DataFrame:
    """Return stored payments whose absolute z-score against the user's full history exceeds `max_z_score`."""
    baselines_df = compute_user_baselines(stored_payments(history, "user_id"))
    has_outlier = greatest(z_score("max_amount"), -z_score("min_amount")) > max_z_score
    users_with_outliers = LookupTable(
        materialize(baselines_df.filter(has_outlier)), ["user_id"]
    )
    scored_df = users_with_outliers.join(history).withColumn("z_score", z_score())
    # Deduplicate reloaded rows last, so that only the outliers are shuffled a second time.
    stat_cols = ("trx_count", "mean_amount", "stddev_amount", "z_score")
    outliers_df = stored_payments(
        scored_df.filter(F.abs("z_score") > max_z_score), "user_id", *stat_cols
    )
    return outliers_df.select(*POSITION_COLUMNS, "user_id", "amount", *stat_cols)


def _confusion_counts_at_threshold(threshold_tenths: int) -> Column:
    is_flagged = coalesce(col("deviations") > threshold_tenths / 10, lit(False))
    label = col("label")
    true_positives = count_if(is_flagged & label)
    return struct(
        lit(threshold_tenths).alias("threshold_tenths"),
        true_positives.alias("true_positives"),
        count_if(is_flagged & ~label).alias("false_positives"),
        count_if(~is_flagged & label).alias("false_negatives"),
        count_if(~is_flagged & ~label).alias("true_negatives"),
        try_divide(true_positives, count_if(is_flagged)).alias("alert_precision"),
        try_divide(true_positives, count_if(label)).alias("alert_recall"),
    )


def evaluate_thresholds(
    history: DataFrame,
    reviews: DataFrame,
    thresholds_tenths: Sequence[int] = range(10, 51, 5),
) -> DataFrame:
    """Compute precision and recall on the labelled payments for each z-score threshold, given in tenths."""
    baselines = LookupTable(
        materialize(compute_user_baselines(stored_payments(history, "user_id"))),
        ["user_id"],
    )
    labelled_df = baselines.join(labelled_payments(history, reviews, "user_id"), "left")
    scored_df = labelled_df.select("label", F.abs(z_score()).alias("deviations"))
    return scored_df.agg(
        array(*map(_confusion_counts_at_threshold, thresholds_tenths)).alias(
            "thresholds"
        )
    ).select(inline("thresholds"))


def find_outlier_minutes(
    messages: DataFrame, baseline_minutes: int = 60, max_z_score: float = MAX_Z_SCORE
) -> DataFrame:
    """Return the minutes whose total valid amount is an outlier against the preceding `baseline_minutes`.

    The time series spans the first arrival to the last. Empty minutes are filled with 0 to expose outages.
    """
    arrival_minute = period_number("kafka_timestamp", MINUTE)
    start, end = messages.agg(
        zeroifnull(F.min(arrival_minute)), zeroifnull(F.max(arrival_minute) + 1)
    ).first()
    totals_df = window_totals(messages).withColumn(
        "minute", period_number("window_start", MINUTE)
    )
    series_df = (
        messages.sparkSession.range(start, end)
        .toDF("minute")
        .join(totals_df, "minute", "left")
        .fillna(0)
    )

    # Blocks are scored independently, so copy the last minutes of each block into the next as its baseline.
    minute = col("minute")
    block_length = max(DAY // MINUTE, baseline_minutes)
    own_block = floor_div(minute, block_length)
    last_block = floor_div(minute + baseline_minutes, block_length)
    overlapped_df = series_df.withColumn(
        "block", explode(sequence(own_block, last_block))
    )
    baseline_window = (
        Window.partitionBy("block").orderBy(minute).rowsBetween(-baseline_minutes, -1)
    )
    mean = avg("total_amount").over(baseline_window)
    stddev = stddev_samp("total_amount").over(baseline_window)
    has_variance = F.min("total_amount").over(baseline_window) < F.max(
        "total_amount"
    ).over(baseline_window)
    scored_df = overlapped_df.select(
        timestamp_seconds(minute * MINUTE).alias("window_start"),
        "trx_count",
        "total_amount",
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        try_divide(col("total_amount") - mean, stddev).alias("z_score"),
        (
            has_variance
            & (col("block") == own_block)
            & (minute >= start + baseline_minutes)
        ).alias("is_judged"),
    )
    return scored_df.filter(col("is_judged") & (F.abs("z_score") > max_z_score)).drop(
        "is_judged"
    )


def amount_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored payments more than three standard deviations from their user's mean."""
    return find_amount_outliers(read_table(spark, data_dir, "txn_history"))


def anomaly_threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate alert thresholds from one to five standard deviations against analyst labels."""
    history_df = read_table(spark, data_dir, "txn_history")
    reviews_df = read_table(spark, data_dir, "amount_reviews")
    return evaluate_thresholds(history_df, reviews_df)


def window_total_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input minutes whose total spikes or drops relative to the preceding hour."""
    return find_outlier_minutes(read_payloads(spark, data_dir))

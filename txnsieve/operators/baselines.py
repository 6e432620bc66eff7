"""Per-user spending baselines computed from payment history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    max_by,
    stddev_samp,
    struct,
    try_divide,
)

from txnsieve.config import DEFAULT_POLICY, Policy
from txnsieve.functions.checks import amount_in_range
from txnsieve.schemas import POSITION_COLUMNS

MIN_PAYMENTS = 10
MAX_Z_SCORE = 3.0


def stored_payments(
    history: DataFrame, *columns: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Select Kafka position, amount and `columns` for payments with an in-range amount, deduplicating reloaded rows."""
    return (
        history.filter(amount_in_range(policy))
        .select(*POSITION_COLUMNS, "amount", *columns)
        .distinct()
    )


def compute_user_baselines(
    payments: DataFrame, min_payments: int = MIN_PAYMENTS
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each user's amounts.

    Excludes users with fewer than `min_payments` payments or whose amounts are all equal.
    """
    user_stats = payments.groupBy("user_id").agg(
        count("*").alias("trx_count"),
        avg("amount").alias("mean_amount"),
        stddev_samp("amount").alias("stddev_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return user_stats.filter(
        (col("trx_count") >= min_payments) & (col("min_amount") < col("max_amount"))
    )


def z_score(amount_col: str = "amount") -> Column:
    """Return the z-score of an amount against the baseline columns in the same row."""
    return try_divide(col(amount_col) - col("mean_amount"), "stddev_amount")


def labelled_payments(
    history: DataFrame, reviews: DataFrame, *columns: str
) -> DataFrame:
    """Return the analyst-reviewed rows of `stored_payments`, with the latest non-null `is_anomaly` as `label`."""
    latest_label = max_by("is_anomaly", struct("reviewed_at", "review_id"))
    labels = (
        reviews.filter(isnotnull("is_anomaly"))
        .groupBy(*POSITION_COLUMNS)
        .agg(latest_label.alias("label"))
    )
    return stored_payments(
        history.join(labels, list(POSITION_COLUMNS)), *columns, "label"
    )

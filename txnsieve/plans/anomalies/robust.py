"""Per-user statistics that are robust to outliers: medians and iteratively sigma-clipped means.

Both need multiple passes over a user's amounts. Small groups are shuffled once and processed in a
single task. Large (skewed) groups get the same result from distributed aggregations instead.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    lit,
    ln,
    median,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from txnsieve.operators.baselines import MAX_Z_SCORE, MIN_PAYMENTS, stored_payments
from txnsieve.operators.evaluation import with_columns_evaluated_once
from txnsieve.operators.groups import (
    MAX_SMALL_GROUP_ROWS,
    Transform,
    transform_by_group_size,
)
from txnsieve.operators.lookup import LookupTable
from txnsieve.operators.ranking import exact_median, rank_distinct_values
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sinks.side_outputs import write_new_table
from txnsieve.sources.tables import read_table
from txnsieve.workspace import materialize, new_run_path

MAX_CLIP_ITERATIONS = 10

# Scale factor and conventional threshold for the modified z-score (Iglewicz and Hoaglin).
MAD_SCALE = 0.6745
MAX_ROBUST_SCORE = 3.5


def _transform_per_user(
    history: DataFrame,
    small_group_fn: Transform,
    large_group_fn: Transform,
    max_gathered: int,
) -> DataFrame:
    """Apply `transform_by_group_size` to stored payments. Small groups share one shuffle for deduplication and grouping."""
    return transform_by_group_size(
        history.select(*POSITION_COLUMNS, "user_id", "amount"),
        ["user_id"],
        gathered=lambda df: small_group_fn(
            stored_payments(df.repartition("user_id"), "user_id")
        ),
        spread=lambda df: large_group_fn(materialize(stored_payments(df, "user_id"))),
        max_gathered=max_gathered,
    )


def _medians_for_small_groups(payments: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id")
    with_median_df = payments.withColumns(
        {
            "trx_count": F.count("*").over(user_window),
            "log_median": median(ln("amount")).over(user_window),
        }
    )
    return with_median_df.withColumn(
        "log_mad", median(F.abs(ln("amount") - col("log_median"))).over(user_window)
    )


def _medians_for_large_groups(payments: DataFrame) -> DataFrame:
    def with_user_aggregates(
        df: DataFrame, value: Column, *aggregates: Column
    ) -> DataFrame:
        user_stats_df = (
            rank_distinct_values(df, ["user_id"], value)
            .groupBy("user_id")
            .agg(*aggregates)
        )
        return LookupTable(materialize(user_stats_df), ["user_id"]).join(df)

    median_aggs = [
        F.sum("copies").alias("trx_count"),
        exact_median().alias("log_median"),
    ]
    with_median_df = with_user_aggregates(payments, ln("amount"), *median_aggs)
    return with_user_aggregates(
        with_median_df,
        F.abs(ln("amount") - col("log_median")),
        exact_median().alias("log_mad"),
    )


def find_robust_outliers(
    history: DataFrame, max_gathered: int = MAX_SMALL_GROUP_ROWS
) -> DataFrame:
    """Return stored payments whose log amount is an outlier for the user by median absolute deviation (MAD)."""
    with_stats_df = _transform_per_user(
        history, _medians_for_small_groups, _medians_for_large_groups, max_gathered
    )
    score = try_divide(MAD_SCALE * (ln("amount") - col("log_median")), "log_mad")
    outliers_df = with_stats_df.filter(
        (col("trx_count") >= MIN_PAYMENTS) & (F.abs(score) > MAX_ROBUST_SCORE)
    )
    return outliers_df.select(
        *POSITION_COLUMNS,
        "user_id",
        "amount",
        "log_median",
        "log_mad",
        score.alias("robust_score"),
    )


def _is_within_clip_bounds(amount: Column, baseline: Column) -> Column:
    """Check whether `amount` is within both the min/max range and the sigma-clipping bounds of `baseline`."""
    # The tolerance prevents floating-point error from excluding an amount exactly at the limit.
    max_distance = MAX_Z_SCORE * baseline["stddev_amount"] * (1 + 1e-12)
    low = baseline["min_amount"]
    high = baseline["max_amount"]
    return amount.between(low, high) & (
        (low == high) | (F.abs(amount - baseline["mean_amount"]) <= max_distance)
    )


def _has_converged(baseline: Column) -> Column:
    return _is_within_clip_bounds(
        baseline["min_amount"], baseline
    ) & _is_within_clip_bounds(baseline["max_amount"], baseline)


def _baseline_struct(
    iteration: Column,
    count: Column,
    mean: Column,
    stddev: Column,
    low: Column,
    high: Column,
) -> Column:
    return struct(
        iteration.alias("clips"),
        count.cast("bigint").alias("kept_count"),
        mean.alias("mean_amount"),
        when(low == high, 0.0).otherwise(stddev).alias("stddev_amount"),
        low.alias("min_amount"),
        high.alias("max_amount"),
    )


def _baseline_from_array(amounts: Column, iteration: Column) -> Column:
    def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
        """Return `fn(value)`, evaluating `value` only once regardless of how often `fn` references it."""
        return transform(array(value), fn)[0]

    def compute_baseline(values: Column) -> Column:
        def build_from_mean(mean: Column) -> Column:
            sum_of_squares = aggregate(
                values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
            )
            stddev = sqrt(sum_of_squares / (size(values) - 1))
            return _baseline_struct(
                iteration,
                size(values),
                mean,
                stddev,
                array_min(values),
                array_max(values),
            )

        return evaluate_once(
            aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values),
            build_from_mean,
        )

    return evaluate_once(amounts, compute_baseline)


def _sigma_clip_small_groups(payments: DataFrame) -> DataFrame:
    amounts = col("amounts")
    user_amounts_df = payments.groupBy("user_id").agg(
        sort_array(collect_list("amount")).alias("amounts")
    )

    def clip_once(baseline: Column, iteration: Column) -> Column:
        next_baseline = _baseline_from_array(
            F.filter(amounts, lambda amount: _is_within_clip_bounds(amount, baseline)),
            iteration,
        )
        return when(_has_converged(baseline), baseline).otherwise(next_baseline)

    final_baseline = aggregate(
        sequence(lit(1), lit(MAX_CLIP_ITERATIONS)),
        _baseline_from_array(amounts, lit(0)),
        clip_once,
    )
    clipped_df = with_columns_evaluated_once(
        user_amounts_df.filter(size(amounts) >= MIN_PAYMENTS), baseline=final_baseline
    )
    return clipped_df.select("user_id", size(amounts).alias("trx_count"), "baseline")


def _sigma_clip_large_groups(payments: DataFrame) -> DataFrame:
    amount = col("amount")
    baseline = col("baseline")
    statistics = [
        F.count("*"),
        avg(amount),
        stddev_samp(amount),
        F.min(amount),
        F.max(amount),
    ]
    iteration_dfs, inliers_df = [], payments
    for iteration in range(MAX_CLIP_ITERATIONS + 1):
        baselines_df = inliers_df.groupBy("user_id").agg(
            _baseline_struct(lit(iteration), *statistics).alias("baseline")
        )
        iteration_dfs.append(materialize(baselines_df))
        unconverged_users = LookupTable(
            iteration_dfs[-1].filter(~_has_converged(baseline)), ["user_id"]
        )
        if not unconverged_users.size.rows:
            break
        # Inliers always form an interval, so each iteration can filter the original payments without growing the query plan.
        inliers_df = unconverged_users.join(payments).filter(
            _is_within_clip_bounds(amount, baseline)
        )
    grouped_by_user = reduce(DataFrame.union, iteration_dfs).groupBy("user_id")
    final_df = grouped_by_user.agg(
        F.max(baseline["kept_count"]).alias("trx_count"),
        F.max(baseline).alias("baseline"),
    )
    return final_df.filter(col("trx_count") >= MIN_PAYMENTS)


def clip_baselines(
    history: DataFrame, max_gathered: int = MAX_SMALL_GROUP_ROWS
) -> DataFrame:
    """Compute each user's baseline by 3-sigma clipping until convergence, for at most ten iterations."""
    baseline = col("baseline")
    return _transform_per_user(
        history, _sigma_clip_small_groups, _sigma_clip_large_groups, max_gathered
    ).select(
        "user_id",
        baseline["clips"].alias("rounds"),
        "baseline.kept_count",
        (col("trx_count") - baseline["kept_count"]).alias("removed_count"),
        *[
            f"baseline.{statistic}_amount"
            for statistic in ("mean", "stddev", "min", "max")
        ],
        _has_converged(baseline).alias("is_converged"),
    )


def amount_robust_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored payments that are unusually large or small for their user, by the outlier-robust modified z-score."""
    return find_robust_outliers(read_table(spark, data_dir, "txn_history"))


def amount_clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's sigma-clipped amount baseline and write the result to a table."""
    return write_new_table(
        clip_baselines(read_table(spark, data_dir, "txn_history")),
        new_run_path(spark, "clipped-baselines"),
    )

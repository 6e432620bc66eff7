"""Pre-aggregated payment history, so dashboards do not have to scan the payments table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_from_unix_date,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    struct,
    unix_date,
    xxhash64,
    year,
)

from txnsieve.config import DEFAULT_POLICY, Policy
from txnsieve.functions.labels import source_label
from txnsieve.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    period_number,
    utc_date,
)
from txnsieve.operators.baselines import stored_payments
from txnsieve.operators.ranking import approx_percentiles
from txnsieve.operators.running import with_running_aggregates, sketch_union, total
from txnsieve.sinks.side_outputs import write_new_table
from txnsieve.sources.tables import read_table
from txnsieve.workspace import materialize, new_run_path

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# 2 ** 14 registers: 16 KB per day, and a standard error of 0.8 percent.
_HLL_PRECISION = 14


def _enclosing_window(grain: str, seconds: int) -> Column:
    start = floor_time("minute", seconds)
    end = add_seconds(start, seconds)
    return struct(
        lit(grain).alias("grain"), start.alias("window_start"), end.alias("window_end")
    )


def roll_up(history: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute totals and running totals per source and grain. Hours and days are rolled up from minute aggregates."""
    payments = stored_payments(history, "event_time", "source", policy=policy)
    minute_totals = payments.groupBy(
        source_label(), floor_time("event_time", MINUTE).alias("minute")
    ).agg(
        count("*").alias("trx_count"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    window_totals = (
        minute_totals.select(
            "*", inline(array(*[_enclosing_window(*grain) for grain in GRAINS.items()]))
        )
        .groupBy("grain", "source_label", "window_start", "window_end")
        .agg(
            F.sum("trx_count").alias("trx_count"),
            F.sum("total_amount").alias("total_amount"),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
        )
    )
    return with_running_aggregates(
        materialize(window_totals),
        keys=["grain", "source_label"],
        order=["window_start"],
        block=period_number("window_start", DAY),
        through={"running_total": total("total_amount")},
    )


def build_daily_user_sketches(history: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of paying users per event date."""
    # Hash the user ID because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_PRECISION)
    return history.groupBy(utc_date("event_time").alias("event_date")).agg(
        sketch.alias("users")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct users using only the stored daily sketches."""
    week_ends = explode(sequence(unix_date("event_date"), unix_date("event_date") + 6))
    weekly_sketches = (
        sketches.select("users", week_ends.alias("day"))
        .groupBy(date_from_unix_date("day").alias("event_date"))
        .agg(hll_union_agg("users").alias("weekly"))
    )
    daily_sketches = with_running_aggregates(
        sketches,
        order=["event_date"],
        block=year("event_date"),
        through={"total": sketch_union("users")},
    )
    sketch_columns = {
        "daily_users": "users",
        "weekly_users": "weekly",
        "total_users": "total",
    }
    estimates = [
        hll_sketch_estimate(sketch).alias(name)
        for name, sketch in sketch_columns.items()
    ]
    return daily_sketches.join(weekly_sketches, "event_date").select(
        "event_date", *estimates
    )


def estimate_amount_quantiles(
    history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute approximate amount percentiles and the exact count, min and max per event date and source."""
    payments = stored_payments(history, "event_time", "source", policy=policy)
    return payments.groupBy(
        utc_date("event_time").alias("event_date"), source_label()
    ).agg(
        count("*").alias("trx_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *approx_percentiles(
            "amount", {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
        ),
    )


def history_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write minute, hour and day totals of the payment history per source to a table partitioned by grain."""
    return write_new_table(
        roll_up(read_table(spark, data_dir, "txn_history")),
        new_run_path(spark, "rollup"),
        split_by="grain",
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and use them to estimate daily, weekly and all-time paying users."""
    sketches = build_daily_user_sketches(read_table(spark, data_dir, "txn_history"))
    return estimate_active_users(
        write_new_table(sketches, new_run_path(spark, "user-sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily amount percentiles per source, for setting limits and alert thresholds."""
    return estimate_amount_quantiles(read_table(spark, data_dir, "txn_history"))

"""Tumbling event-time window aggregations and running totals across windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from txnsieve.config import DEFAULT_POLICY, Policy
from txnsieve.functions.times import DAY, HOUR, add_seconds, period_number, format_utc
from txnsieve.operators.running import with_running_aggregates, total


def tumbling_totals(
    events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Compute `trx_count` and `total_amount` per half-open `event_time` window, for batch or streaming input."""
    aggregates = {
        "trx_count": count("*"),
        "total_amount": F.sum("amount"),
        **aggregates,
    }
    window = F.window("event_time", f"{policy.window_seconds} seconds")
    totals_df = events.groupBy(*by, window).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    bounds = [
        col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return totals_df.select(*by, *bounds, *aggregates)


def with_running_totals(window_totals: DataFrame) -> DataFrame:
    """Add `running_count`, `running_total` and `grand_total` to stored or materialized window totals."""
    return with_running_aggregates(
        window_totals,
        order=["window_start"],
        block=period_number("window_start", DAY),
        through={
            "running_count": total("trx_count"),
            "running_total": total("total_amount"),
        },
        overall={"grand_total": total("total_amount")},
    )


def build_window_report_lines(
    batch_window_totals: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the per-batch window report from `trx_count` and `total_amount` per batch and window.

    `window_running_total` sums one window, and `running_total` all windows, over the current and
    preceding batches. Rows with a null `batch_time` are carried-forward totals: they contribute to the
    sums but are excluded from the output. `batch_window_totals` is read twice.
    """
    running_window = Window.partitionBy("window_start").orderBy("batch_time")
    running_totals_df = with_running_aggregates(
        batch_window_totals.withColumn(
            "window_running_total", F.sum("total_amount").over(running_window)
        ),
        order=["batch_time"],
        block=period_number("batch_time", HOUR),
        through={"running_total": total("total_amount")},
    )
    return running_totals_df.filter(isnotnull("batch_time")).select(
        "batch_time",
        "window_start",
        add_seconds("window_start", policy.window_seconds).alias("window_end"),
        format_utc("window_start").alias("window_label"),
        "trx_count",
        "total_amount",
        "window_running_total",
        F.sum("trx_count")
        .over(Window.partitionBy("batch_time"))
        .alias("batch_trx_count"),
        "running_total",
    )

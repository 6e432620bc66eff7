"""Compute a per-batch event-time watermark as a column.

Spark's built-in watermark advances once per micro-batch and silently drops late events. Routing them
to a dead-letter output requires a watermark value that is independent of micro-batch boundaries.
"""

from pyspark.sql import DataFrame

from txnsieve.config import DEFAULT_POLICY, Policy
from txnsieve.functions.times import HOUR, add_seconds, period_number
from txnsieve.operators.running import (
    MergeableAggregate,
    max_aggregate,
    with_running_aggregates,
)


def with_watermark(
    batches: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    **extra_aggregates: MergeableAggregate
) -> DataFrame:
    """Add a `watermark` column to a DataFrame of `batch_time` and `max_event_time`. The input is read twice.

    The watermark is the maximum event time of all preceding batches minus the allowed lateness, or null
    if there is none. `extra_aggregates` are additional columns computed over the preceding batches.
    """
    aggregates = {"watermark": max_aggregate("max_event_time"), **extra_aggregates}
    running_df = with_running_aggregates(
        batches,
        order=["batch_time"],
        block=period_number("batch_time", HOUR),
        before=aggregates,
    )
    return running_df.withColumn(
        "watermark", add_seconds("watermark", -policy.lateness_seconds)
    )

"""Arrival delay reports for choosing a lateness threshold and its time basis (processing time or watermark)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from txnsieve.config import DEFAULT_POLICY, Policy
from txnsieve.functions.checks import is_late
from txnsieve.functions.labels import source_label
from txnsieve.functions.times import HOUR, floor_time
from txnsieve.operators.classification import PROCESSING_ORDER, screen
from txnsieve.operators.copies import deduplicate_keep_first
from txnsieve.operators.lookup import LookupTable
from txnsieve.operators.ranking import approx_percentiles
from txnsieve.operators.running import min_aggregate
from txnsieve.operators.watermarks import with_watermark
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sources.tables import read_payloads
from txnsieve.workspace import materialize

CANDIDATE_LIMITS = (30, 60, 120, 180, 300, 600, 3600)


def sweep_lateness_limits(
    events: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Compute the count and amount of well-formed events that each limit, in seconds, would reject per source."""
    exceeds_limit = {limit: col("delay_seconds") > limit for limit in limits}
    per_limit = [
        struct(
            lit(limit).alias("limit_seconds"),
            count("*").alias("event_count"),
            count_if(exceeds_limit[limit]).alias("late_count"),
            (count_if(exceeds_limit[limit]) / count("*")).alias("late_share"),
            F.sum(when(exceeds_limit[limit], col("amount")).otherwise(0.0)).alias(
                "late_amount"
            ),
        )
        for limit in limits
    ]
    per_source = (
        events.filter(isnull("field_error"))
        .groupBy(source_label())
        .agg(array(*per_limit).alias("limits"))
    )
    return per_source.select("source_label", inline("limits"))


def estimate_delays(events: DataFrame) -> DataFrame:
    """Estimate delay percentiles of well-formed events per arrival hour and source."""
    arrival_hour = floor_time("kafka_timestamp", HOUR).alias("arrival_hour")
    return (
        events.filter(isnull("field_error"))
        .groupBy(arrival_hour, source_label())
        .agg(
            count("*").alias("event_count"),
            count_if(col("delay_seconds") < 0).alias("future_count"),
            F.max("delay_seconds").alias("max_delay"),
            *approx_percentiles(
                "delay_seconds",
                {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99},
            ),
        )
    )


def _watermarks_with_source_messages(events: DataFrame, policy: Policy) -> DataFrame:
    event_time_desc = struct(
        (-unix_seconds("event_time")).alias("age"), *PROCESSING_ORDER
    )
    batches = events.groupBy("batch_time").agg(
        F.max("event_time").alias("max_event_time"),
        F.min(when(isnotnull("event_time"), event_time_desc)).alias("newest"),
    )
    return with_watermark(batches, policy, setter=min_aggregate("newest")).select(
        "batch_time",
        "max_event_time",
        "watermark",
        col("setter.kafka_partition").alias("setter_partition"),
        col("setter.kafka_offset").alias("setter_offset"),
    )


def trace_watermark(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each batch's watermark, the message that set it, and counts of well-formed events late by watermark or batch time."""
    well_formed_count = count_if(isnull("field_error"))
    event_time_counts = materialize(
        deduplicate_keep_first(
            events,
            ["batch_time", "event_time"],
            POSITION_COLUMNS,
            events=well_formed_count,
        )
    )
    batches = materialize(_watermarks_with_source_messages(event_time_counts, policy))
    late_by_clock = is_late("batch_time", policy)
    late_by_watermark = col("event_time") < col("watermark")
    late_conditions = {
        "clock": late_by_clock,
        "watermark": late_by_watermark,
        "watermark_only": late_by_watermark & ~late_by_clock,
    }
    return (
        LookupTable(batches, ["batch_time"])
        .join(event_time_counts)
        .groupBy(
            *batches.columns,
            (col("watermark") > col("batch_time")).eqNullSafe(True).alias("is_ahead"),
        )
        .agg(
            *[
                F.sum(when(condition, col("events")).otherwise(0)).alias(
                    f"late_by_{name}"
                )
                for name, condition in late_conditions.items()
            ]
        )
    )


def late_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejections per source under lateness limits from 30 seconds to one hour."""
    return sweep_lateness_limits(screen(read_payloads(spark, data_dir)))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay percentiles per source."""
    return estimate_delays(screen(read_payloads(spark, data_dir)))


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the watermark per batch to identify producers whose clock skew would mark valid events as late."""
    return trace_watermark(screen(read_payloads(spark, data_dir)))

"""Check that every input message reached exactly one output topic, and measure delivery latency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lag, lit, when

from txnsieve.functions.times import HOUR, floor_div, floor_time, micros_between
from txnsieve.operators.deliveries import (
    SINK_POSITION,
    decode_output_topics,
    quarantine_malformed,
    deduplicate_by_origin,
)
from txnsieve.operators.ranking import exact_percentile, rank_distinct_values
from txnsieve.operators.running import offset_block
from txnsieve.schemas import POSITION_COLUMNS, SINK_FIELDS
from txnsieve.sources.tables import read_output_topics
from txnsieve.workspace import new_run_path


def deduplicate_deliveries(
    valid: DataFrame, dlq: DataFrame, quarantine_path: str
) -> DataFrame:
    """Return the earliest delivery of each input message. Malformed messages are quarantined."""
    fields = ("user_id", "amount", "event_time", "error_reason")
    deliveries = quarantine_malformed(
        decode_output_topics(valid, dlq, *fields), quarantine_path
    )
    is_conflict = (col("valid_copies") > 0) & (col("dlq_copies") > 0)
    return deduplicate_by_origin(deliveries, *fields).select(
        *POSITION_COLUMNS,
        "route",
        "written_at",
        *fields,
        "valid_copies",
        "dlq_copies",
        is_conflict.alias("is_conflict"),
    )


def reconcile(valid: DataFrame, dlq: DataFrame) -> DataFrame:
    """Count the offsets in each input partition's delivered range that reached one output topic, both or neither."""
    deduplicated = deduplicate_by_origin(decode_output_topics(valid, dlq)).withColumn(
        "block", offset_block()
    )
    offset = col("kafka_offset")
    in_valid = col("valid_copies") > 0
    in_dlq = col("dlq_copies") > 0

    # Detect gaps within offset blocks, then between blocks, to avoid sorting an entire Kafka partition.
    previous_offset = lag(offset).over(
        Window.partitionBy("kafka_partition", "block").orderBy(offset)
    )
    blocks = (
        deduplicated.withColumn("gap", offset - previous_offset - 1)
        .groupBy("kafka_partition", "block")
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            count_if(~in_dlq).alias("valid_only"),
            count_if(~in_valid).alias("dlq_only"),
            count_if(in_valid & in_dlq).alias("in_both"),
            count("*").alias("offsets"),
            F.sum(col("valid_copies") + col("dlq_copies")).alias("copies"),
            F.max("gap").alias("gap_inside"),
        )
    )
    previous_block_end = lag("last_offset").over(
        Window.partitionBy("kafka_partition").orderBy("block")
    )
    return (
        blocks.withColumn("gap_before", col("first_offset") - previous_block_end - 1)
        .groupBy("kafka_partition")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            *[
                F.sum(name).alias(name)
                for name in ("valid_only", "dlq_only", "in_both")
            ],
            (F.max("last_offset") - F.min("first_offset") - F.sum("offsets") + 1).alias(
                "missing_count"
            ),
            F.max(greatest("gap_inside", "gap_before", lit(0))).alias("longest_gap"),
            (F.sum("copies") - F.sum("offsets")).alias("surplus_copies"),
        )
    )


def measure_latency(valid: DataFrame, dlq: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per route and hour, in milliseconds from arrival to first delivery."""
    first_deliveries = deduplicate_by_origin(
        decode_output_topics(valid, dlq), "kafka_timestamp"
    )
    latency_ms = floor_div(micros_between("kafka_timestamp", "written_at"), 1_000)
    keys = ["route", "written_hour"]
    latencies = rank_distinct_values(
        first_deliveries.withColumn("written_hour", floor_time("written_at", HOUR)),
        keys,
        latency_ms,
    )
    thresholds_ms = {"within_10s": 10_000, "within_3min": 180_000}
    return latencies.groupBy(*keys).agg(
        F.sum("copies").alias("message_count"),
        *[
            F.sum(when(col("value") <= ms, col("copies")).otherwise(0)).alias(name)
            for name, ms in thresholds_ms.items()
        ],
        *[
            exact_percentile(percentile).alias(f"p{percentile}_ms")
            for percentile in (50, 95, 99)
        ],
        F.max("value").alias("max_ms"),
    )


def decode_sink_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode both output topics into typed rows, including duplicates and malformed messages."""
    deliveries = decode_output_topics(
        *read_output_topics(spark, data_dir), *SINK_FIELDS
    )
    return deliveries.select(
        "route", *SINK_POSITION, "written_at", *SINK_FIELDS, "is_readable"
    )


def sink_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the output topics to one row per input message."""
    return deduplicate_deliveries(
        *read_output_topics(spark, data_dir),
        new_run_path(spark, "unreadable-deliveries"),
    )


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and conflicting deliveries per input partition."""
    return reconcile(*read_output_topics(spark, data_dir))


def sink_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly end-to-end latency from the input topic to each output topic."""
    return measure_latency(*read_output_topics(spark, data_dir))

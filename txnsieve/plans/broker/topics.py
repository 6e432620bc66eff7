"""Topic inspection: message previews, sizes, offset gaps, key distribution and idle periods."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    row_number,
    struct,
    when,
    zeroifnull,
)

from txnsieve.config import DEFAULT_POLICY, Policy
from txnsieve.functions.json_text import decode_utf8
from txnsieve.functions.times import HOUR, floor_div, period_number, seconds_between
from txnsieve.operators.classification import with_arrival_batch_time
from txnsieve.operators.decoding import with_json_fields
from txnsieve.operators.running import (
    max_aggregate,
    offset_block,
    with_running_aggregates,
    total,
)
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sources.tables import read_payloads, read_table, read_topics
from txnsieve.workspace import materialize

DEFAULT_PEEK_COUNT = 20


def _with_topic_names(topics: Mapping[str, DataFrame]) -> DataFrame:
    topic_dfs = [
        messages.withColumn("topic", lit(topic)) for topic, messages in topics.items()
    ]
    return reduce(DataFrame.unionByName, topic_dfs)


def peek(topics: Mapping[str, DataFrame], count: int = DEFAULT_PEEK_COUNT) -> DataFrame:
    """Return the `count` oldest messages of each topic as text. A per-task top-N avoids a full sort."""
    order_columns = ["kafka_timestamp", *POSITION_COLUMNS]
    oldest_messages = _with_topic_names(
        {
            topic: messages.orderBy(*order_columns).limit(count)
            for topic, messages in topics.items()
        }
    )
    return oldest_messages.select(
        "topic",
        row_number()
        .over(Window.partitionBy("topic").orderBy(*order_columns))
        .alias("message_number"),
        *POSITION_COLUMNS,
        "kafka_timestamp",
        "kafka_key",
        decode_utf8("kafka_value").alias("value_text"),
    )


def count_messages(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the message count, offset range, byte size and time range per partition without decoding payloads."""
    partition_stats = (
        _with_topic_names(topics)
        .groupBy("topic", "kafka_partition")
        .agg(
            F.count("*").alias("message_count"),
            F.min("kafka_offset").alias("first_offset"),
            (F.max("kafka_offset") + 1).alias("end_offset"),
            count_if(isnull("kafka_value")).alias("null_value_count"),
            zeroifnull(F.sum(octet_length("kafka_value"))).alias("value_bytes"),
            F.min("kafka_timestamp").alias("first_at"),
            F.max("kafka_timestamp").alias("last_at"),
        )
    )
    return partition_stats.withColumn(
        "topic_count", F.sum("message_count").over(Window.partitionBy("topic"))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges in each partition, with the timestamps of the messages before and after each gap."""
    with_previous = with_running_aggregates(
        messages.select(*POSITION_COLUMNS, "kafka_timestamp"),
        keys=["kafka_partition"],
        order=["kafka_offset"],
        block=offset_block(),
        before={"previous": max_aggregate(struct("kafka_offset", "kafka_timestamp"))},
    )
    offset = col("kafka_offset")
    previous_offset = col("previous.kafka_offset")
    return with_previous.filter(offset - previous_offset > 1).select(
        "kafka_partition",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_count"),
        col("previous.kafka_timestamp").alias("before_at"),
        col("kafka_timestamp").alias("after_at"),
    )


def audit_keys(messages: DataFrame) -> DataFrame:
    """Report each partition's load and count keys that are null, differ from `user_id` or appear in other partitions."""
    parsed = with_json_fields(
        messages, decode_utf8("kafka_value"), {"user_id": "string"}
    )
    key_stats = parsed.groupBy("kafka_partition", "kafka_key").agg(
        F.count("*").alias("messages"),
        count_if(col("kafka_key") != col("user_id")).alias("mismatches"),
    )
    has_key = isnotnull("kafka_key")
    message_count = col("messages")
    partition_stats = materialize(
        key_stats.withColumn(
            "is_shared", F.count("*").over(Window.partitionBy("kafka_key")) > 1
        )
        .groupBy("kafka_partition")
        .agg(
            F.sum(message_count).alias("message_count"),
            F.sum(when(has_key, 0).otherwise(message_count)).alias("keyless_count"),
            F.sum("mismatches").alias("mismatch_count"),
            count_if(has_key).alias("key_count"),
            count_if(has_key & col("is_shared")).alias("shared_key_count"),
            min_by(
                "kafka_key", when(has_key, struct(-message_count, "kafka_key"))
            ).alias("top_key"),
            F.max(when(has_key, message_count).otherwise(0)).alias("top_key_count"),
        )
    )
    load_ratio = (
        col("message_count") / partition_stats.agg(avg("message_count")).scalar()
    )
    key_metric_columns = partition_stats.drop(
        "kafka_partition", "message_count"
    ).columns
    return partition_stats.select(
        "kafka_partition",
        "message_count",
        load_ratio.alias("load_ratio"),
        *key_metric_columns,
    )


def find_idle_periods(
    messages: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find partition idle periods longer than the lateness threshold and count other partitions' messages during each."""
    batches = materialize(
        with_arrival_batch_time(messages, policy)
        .groupBy("kafka_partition", "batch_time")
        .count()
    )
    ordering_kwargs = {
        "order": ["batch_time"],
        "block": period_number("batch_time", HOUR),
    }
    with_previous = with_running_aggregates(
        batches,
        keys=["kafka_partition"],
        **ordering_kwargs,
        before={"idle_from": max_aggregate("batch_time")},
    )
    idle_seconds = seconds_between("idle_from", "idle_to")
    idle_periods = with_previous.withColumnRenamed("batch_time", "idle_to").filter(
        idle_seconds > policy.lateness_seconds
    )

    # The idle partition has no messages in the interval, so any increase in the topic's running count is from other partitions.
    topic_counts = with_running_aggregates(
        batches.groupBy("batch_time").agg(F.sum("count").alias("count")),
        **ordering_kwargs,
        before={"count_before": total("count")},
    )
    start_counts = topic_counts.select(
        col("batch_time").alias("idle_from"),
        expr("count_before + count").alias("at_start"),
    )
    end_counts = topic_counts.select(
        col("batch_time").alias("idle_to"), col("count_before").alias("at_end")
    )
    return (
        idle_periods.join(start_counts, "idle_from")
        .join(end_counts, "idle_to")
        .select(
            "kafka_partition",
            "idle_from",
            "idle_to",
            (floor_div(idle_seconds, policy.batch_seconds) - 1).alias("empty_triggers"),
            (col("at_end") - col("at_start")).alias("other_messages"),
        )
    )


def topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 messages from each of the input, valid and dead-letter topics."""
    return peek(read_topics(spark, data_dir))


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message counts, offset ranges and sizes for each partition of the three topics."""
    return count_messages(read_topics(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offsets missing from the input topic, which the streaming job silently skips."""
    return find_offset_gaps(read_table(spark, data_dir, "txn_messages"))


def partition_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the input topic for partition skew and for message keys that break per-user ordering."""
    return audit_keys(read_payloads(spark, data_dir))


def partition_idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report long idle periods per input partition. Zero `other_messages` indicates a topic-wide outage."""
    return find_idle_periods(read_table(spark, data_dir, "txn_messages"))

"""Simulation of how a per-trigger rate limit affects the backlog and event lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    timestamp_seconds,
    when,
    zeroifnull,
)

from txnsieve.config import DEFAULT_POLICY, MESSAGES_PER_TRIGGER, Policy
from txnsieve.functions.checks import is_late
from txnsieve.functions.times import floor_div, period_number
from txnsieve.operators.classification import screen
from txnsieve.operators.lookup import LookupTable
from txnsieve.operators.ranking import with_range_blocks
from txnsieve.operators.running import max_aggregate, with_running_aggregates, total
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sources.tables import read_payloads
from txnsieve.workspace import cached, materialize

_QUEUE_ORDER = ("kafka_timestamp", *POSITION_COLUMNS)
_TRIGGERS_PER_BLOCK = 1_024


def _with_trigger(queue: DataFrame, arrival_counts: DataFrame, limit: int) -> DataFrame:
    """Add the number of the `trigger` that consumes each message, without iterating over triggers.

    Trigger t covers `limit` slots starting at t * limit. Each message is assigned the next slot, but never
    one before the first slot of its arrival batch. Its slot is therefore rank + skipped, where skipped is
    the running maximum over batches of (first slot of the batch - messages in earlier batches).
    """
    ordering_kwargs = {
        "order": ["batch"],
        "block": floor_div(col("batch"), _TRIGGERS_PER_BLOCK),
    }
    cumulative_counts = with_running_aggregates(
        arrival_counts, **ordering_kwargs, before={"ahead": total("arrived")}
    )
    skipped_slots = with_running_aggregates(
        cumulative_counts,
        **ordering_kwargs,
        through={"skipped": max_aggregate(col("batch") * limit - col("ahead"))},
    )
    ranked = with_running_aggregates(
        queue, order=_QUEUE_ORDER, block=col("block"), before={"rank": total(lit(1))}
    )
    joined = LookupTable(
        materialize(skipped_slots.select("batch", "skipped")), ["batch"]
    ).join(ranked)
    return joined.withColumn("trigger", floor_div(col("rank") + col("skipped"), limit))


def with_rate_limited_batches(
    messages: DataFrame,
    limit: int = MESSAGES_PER_TRIGGER,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add each message's `batch_time`, assuming every trigger consumes up to `limit` pending messages, oldest first."""
    batch = period_number("kafka_timestamp", policy.batch_seconds) + 1
    queue = with_range_blocks(
        messages.select(*_QUEUE_ORDER, batch.alias("batch")), _QUEUE_ORDER
    )
    arrival_counts = materialize(
        queue.groupBy("batch").agg(count("*").alias("arrived"))
    )
    batch_time = timestamp_seconds(col("trigger") * policy.batch_seconds).alias(
        "batch_time"
    )
    batch_assignments = materialize(
        _with_trigger(queue, arrival_counts, limit).select(
            *POSITION_COLUMNS, batch_time
        )
    )
    return messages.join(batch_assignments, list(POSITION_COLUMNS))


def simulate_rate_limit(
    events: DataFrame,
    limit: int = MESSAGES_PER_TRIGGER,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per non-empty trigger, assuming each consumes up to `limit` pending screened events, oldest first."""
    pending = events.select(
        *_QUEUE_ORDER,
        period_number("batch_time", policy.batch_seconds).alias("batch"),
        when(isnull("field_error"), col("event_time")).alias("event_time"),
        col("is_late").alias("arrived_late"),
    )
    with cached(pending):
        queue = with_range_blocks(pending, _QUEUE_ORDER)
    arrival_counts = materialize(
        queue.groupBy("batch").agg(count("*").alias("arrived"))
    )

    trigger_time = timestamp_seconds(col("trigger") * policy.batch_seconds)
    is_late_at_trigger = is_late(trigger_time, policy)
    backlog_changes = _with_trigger(queue, arrival_counts, limit).unionByName(
        arrival_counts.withColumnRenamed("batch", "trigger"), allowMissingColumns=True
    )
    triggers = backlog_changes.groupBy("trigger").agg(
        count("rank").alias("message_count"),
        (zeroifnull(F.sum("arrived")) - count("rank")).alias("backlog_change"),
        count_if(is_late_at_trigger).alias("late_count"),
        count_if(is_late_at_trigger & ~col("arrived_late")).alias(
            "late_by_limit_count"
        ),
    )
    numbered = with_running_aggregates(
        materialize(triggers),
        order=["trigger"],
        block=floor_div(col("trigger"), _TRIGGERS_PER_BLOCK),
        before={"batch_id": total(lit(1))},
        through={"backlog": total("backlog_change")},
    )
    return numbered.select(
        "batch_id",
        trigger_time.alias("trigger_time"),
        "message_count",
        "backlog",
        "late_count",
        "late_by_limit_count",
    )


def rate_limited_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input topic's batches, backlog and additional late events under the default per-trigger limit."""
    return simulate_rate_limit(screen(read_payloads(spark, data_dir)))

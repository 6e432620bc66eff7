"""Streaming aggregations for exact per-user totals and heavy-hitter key detection."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from txnsieve.functions.checks import is_blank
from txnsieve.operators.classification import (
    PROCESSING_ORDER,
    VALIDATION_RESULT_COLUMNS,
    aggregate_duplicate_groups,
)
from txnsieve.sinks.batches import AppendOnlyTable, MicroBatchState, KeyedTable
from txnsieve.streaming.job import (
    MicroBatchJob,
    TwoStageJob,
    stream_input,
    replay_input,
)

_USER_TOTALS_SCHEMA = (
    "user_id string, trx_count bigint, total_amount double, rejected_count bigint, "
    "latest struct<event_time:timestamp,batch_time:timestamp,kafka_partition:int,kafka_offset:bigint,amount:double>"
)


def _sum_per_user(deltas_df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("trx_count", "total_amount", "rejected_count")
    ]
    return deltas_df.groupBy("user_id").agg(*sum_exprs, F.max("latest").alias("latest"))


class UserTotalsJob(TwoStageJob):
    """Maintains each user's valid count and total, rejected count, and latest payment by event time.

    Each micro-batch is pre-aggregated to one row per user, so hot keys add no extra load on the
    state store. Only users whose totals changed are written.
    """

    columns = (*VALIDATION_RESULT_COLUMNS, "amount")

    @cached_property
    def hand_over(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.folder / "user_changes", _USER_TOTALS_SCHEMA)

    @cached_property
    def _totals(self) -> KeyedTable:
        return KeyedTable(self.folder / "user_totals", _USER_TOTALS_SCHEMA, ["user_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        groups_df = aggregate_duplicate_groups(
            batch_df.filter(~is_blank("user_id")),
            self.policy,
            ["amount"],
            copies=F.count("*"),
        )
        is_valid = col("is_valid")
        deltas_df = groups_df.select(
            "user_id",
            is_valid.cast("bigint").alias("trx_count"),
            when(is_valid, col("amount")).otherwise(0.0).alias("total_amount"),
            (col("copies") - is_valid.cast("bigint")).alias("rejected_count"),
            when(is_valid, struct("event_time", *PROCESSING_ORDER, "amount")).alias(
                "latest"
            ),
        )
        self.hand_over.append(_sum_per_user(deltas_df), batch_id)

    def second_stage(self, staged_df: DataFrame) -> DataStreamWriter:
        return _sum_per_user(staged_df).writeStream.outputMode("update")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        latest_cols = {
            "last_event_time": col("latest.event_time"),
            "last_amount": col("latest.amount"),
        }
        return self._totals.read().withColumns(latest_cols).drop("latest")


class HeavyKeysJob(MicroBatchJob):
    """Finds keys with at least `min_share` of the keyed messages, using a mergeable Misra-Gries summary.

    Each micro-batch's counts are merged with at most `counters` stored counts, then the
    (counters + 1)-th largest is subtracted from all of them. Estimates never overcount, and undercount
    by at most 1 / (counters + 1) of the keyed messages, regardless of arrival order or batching.
    """

    min_share = 0.01
    counters = 2_000

    @cached_property
    def summary(self) -> MicroBatchState:
        """The per-key counters, plus one null-key row with the exact count of all keyed messages."""
        return MicroBatchState(
            self.folder / "state" / "key_counts", "kafka_key string, count bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(isnotnull("kafka_key")).select("kafka_key")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        count = col("count")
        increments_df = batch_df.select(
            explode(array("kafka_key", lit(None))).alias("kafka_key"),
            lit(1).alias("count"),
        )
        merged_df = (
            increments_df.union(self.summary.before(batch_id))
            .groupBy("kafka_key")
            .agg(F.sum(count).alias("count"))
        )
        top_n = self.counters + 2
        top_counts_df = merged_df.orderBy(count.desc(), "kafka_key").limit(top_n)
        global_window = Window.partitionBy()
        decrement = when(
            F.count("*").over(global_window) == top_n, F.min(count).over(global_window)
        ).otherwise(0)
        decremented_df = top_counts_df.withColumn(
            "count", when(isnull("kafka_key"), count).otherwise(count - decrement)
        )
        self.summary.save(decremented_df.filter(count > 0), batch_id)

    def state(self) -> DataFrame:
        return self.summary.latest()

    def result(self) -> DataFrame:
        summary_df = self.summary.latest()
        keyed_message_count = (
            summary_df.filter(isnull("kafka_key")).select("count").scalar()
        )
        estimates_df = summary_df.filter(isnotnull("kafka_key")).select(
            "kafka_key",
            col("count").alias("estimated_count"),
            keyed_message_count.alias("keyed_messages"),
        )
        share_threshold = self.min_share - 1 / self.counters
        return estimates_df.filter(
            col("estimated_count") >= col("keyed_messages") * share_threshold
        )


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's totals, rejected count and latest payment after processing the full input."""
    return replay_input(UserTotalsJob, spark, data_dir)


def stream_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that account for at least 1% of keyed messages, without storing a counter for every key."""
    return stream_input(HeavyKeysJob, spark, data_dir)

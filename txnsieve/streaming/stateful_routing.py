"""Stateful routing based on previously seen payments or the maximum event time of earlier batches.

Spark's `dropDuplicates` and `withWatermark` maintain similar state, but drop the rows that must be
routed to the dead-letter queue (DLQ).
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from txnsieve.config import DUPLICATE_EVENT, LATE_EVENT
from txnsieve.operators.classification import PROCESSING_ORDER, reject_where, screen
from txnsieve.operators.copies import deduplicate_keep_first
from txnsieve.operators.lookup import LookupTable
from txnsieve.operators.routing import with_route
from txnsieve.operators.watermarks import with_watermark
from txnsieve.schemas import PAYMENT_KEYS, POSITION_COLUMNS, SINK_FIELDS
from txnsieve.sinks.batches import MicroBatchState
from txnsieve.streaming.job import replay_input
from txnsieve.streaming.validator import RoutingJob
from txnsieve.workspace import cached, materialize

_SEEN_PAYMENTS_SCHEMA = "user_id string, event_time timestamp, batch_time timestamp, kafka_partition int, kafka_offset bigint"
_WATERMARKS_SCHEMA = (
    "batch_time timestamp, max_event_time timestamp, watermark timestamp"
)


class CrossBatchDedupJob(RoutingJob):
    """Deduplicates payments across batches. Rejected messages do not count as a first occurrence.

    A payment is evicted from state once any further duplicate would be rejected as late anyway.
    Expiry is based on processing time, so client clock skew cannot cause early eviction.
    """

    members = {**SINK_FIELDS, "first_partition": "int", "first_offset": "bigint"}

    # Minimum interval between batches. Zero with wall-clock time, since the next trigger may fire immediately.
    _pause_seconds = 0

    @cached_property
    def seen(self) -> MicroBatchState:
        return MicroBatchState(
            self.folder / "state" / "seen_payments", _SEEN_PAYMENTS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        self._pause_seconds = (
            0 if "batch_time" in stream.columns else self.policy.batch_seconds
        )
        return screen(stream, self.policy).select(*self.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.filter(isnull("error_reason")).select(
            *PAYMENT_KEYS, *PROCESSING_ORDER
        )
        state_df = self.seen.before(batch_id).withColumn("is_new", lit(False))
        combined_df = candidates_df.withColumn("is_new", lit(True)).unionByName(
            state_df
        )
        # An already emitted payment remains the first occurrence, even if an earlier duplicate is archived later.
        deduped_df = deduplicate_keep_first(
            combined_df, PAYMENT_KEYS, ("is_new", *PROCESSING_ORDER), copies=count("*")
        )
        with cached(batch_df), cached(deduped_df):
            duplicate_keys_df = deduped_df.filter("copies > 1").select(
                *PAYMENT_KEYS, struct(*POSITION_COLUMNS).alias("first")
            )
            is_duplicate = isnull("error_reason") & (
                struct(*POSITION_COLUMNS) != col("first")
            )
            first_position_cols = {
                "first_partition": when(is_duplicate, col("first.kafka_partition")),
                "first_offset": when(is_duplicate, col("first.kafka_offset")),
            }
            joined_df = (
                LookupTable(duplicate_keys_df, PAYMENT_KEYS)
                .join(batch_df, "left")
                .withColumns(first_position_cols)
            )
            self.send(
                with_route(reject_where(joined_df, is_duplicate, DUPLICATE_EVENT)),
                batch_id,
            )
            self.remember(batch_df, deduped_df, batch_id)

    def remember(
        self, batch_df: DataFrame, payments_df: DataFrame, batch_id: int
    ) -> None:
        """Save accepted payments (existing and `is_new`) to state, evicting those expired as of `batch_df`."""
        is_expired = (
            self.forgettable_from() <= batch_df.agg(F.max("batch_time")).scalar()
        )
        self.seen.save(payments_df.filter(~is_expired.eqNullSafe(True)), batch_id)

    def forgettable_from(self) -> Column:
        """Return a payment's state expiry: the earliest batch time after which any duplicate would be late."""
        ttl_seconds = self.policy.lateness_seconds - self._pause_seconds
        return timestamp_micros(unix_micros("event_time") + ttl_seconds * 1_000_000 + 1)

    def state(self) -> DataFrame:
        return self.seen.latest()

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .select(
                *POSITION_COLUMNS,
                "error_reason",
                "route",
                "first_partition",
                "first_offset",
            )
        )


class WatermarkRoutingJob(RoutingJob):
    """Detects late events using an event-time watermark from earlier batches instead of processing time."""

    columns = (*RoutingJob.columns, "field_error")
    members = {**SINK_FIELDS, "watermark": "timestamp"}

    @cached_property
    def _watermarks(self) -> MicroBatchState:
        return MicroBatchState(self.folder / "state" / "watermarks", _WATERMARKS_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Represent all earlier micro-batches as one extra batch with their maximum event time.
        previous_max_df = self._watermarks.before(batch_id).agg(
            F.max("batch_time"), F.max("max_event_time")
        )
        with cached(batch_df):
            batch_max_df = batch_df.groupBy("batch_time").agg(
                F.max("event_time").alias("max_event_time")
            )
            # Materialize because this is read twice, and two scans of an unpopulated cache would both decode the messages.
            max_event_times_df = materialize(batch_max_df.union(previous_max_df))
            watermarks_df = self._watermarks.save(
                with_watermark(max_event_times_df, self.policy), batch_id
            )
            joined_df = LookupTable(
                watermarks_df.select("batch_time", "watermark"), ["batch_time"]
            ).join(batch_df)
            field_checked_df = joined_df.withColumn("error_reason", col("field_error"))
            validated_df = reject_where(
                field_checked_df, col("event_time") < col("watermark"), LATE_EVENT
            )
            self.send(self.classify(validated_df), batch_id)

    def state(self) -> DataFrame:
        return self._watermarks.latest()

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .select(*POSITION_COLUMNS, "watermark", "error_reason", "route")
        )


def stream_cross_batch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's route after cross-batch deduplication. Duplicates reference the accepted message."""
    return replay_input(CrossBatchDedupJob, spark, data_dir)


def stream_watermark_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's route, using a three-minute event-time watermark to detect late events."""
    return replay_input(WatermarkRoutingJob, spark, data_dir)

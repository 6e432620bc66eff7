"""Streaming event-time window aggregations: upserted totals, finalized windows and HyperLogLog sketches."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from txnsieve.config import Policy
from txnsieve.functions.times import DAY, add_seconds, floor_time, utc_date
from txnsieve.operators.classification import (
    PROCESSING_ORDER,
    VALIDATION_RESULT_COLUMNS,
    accepted_events,
    screen,
)
from txnsieve.operators.windows import tumbling_totals
from txnsieve.sinks.batches import AppendOnlyTable, KeyedTable, merge_batch_aggregates
from txnsieve.sinks.dated import DatePartitionedTable
from txnsieve.streaming.job import (
    MicroBatchJob,
    TwoStageJob,
    read_archived_input,
    replay_input,
    replayed,
)
from txnsieve.workspace import cached, new_run_path

_TOTALS_SCHEMA = "window_start timestamp, window_end timestamp, trx_count bigint, total_amount double"
_LIVE_TOTALS_SCHEMA = f"{_TOTALS_SCHEMA}, first_batch_time timestamp, last_batch_time timestamp, micro_batch bigint, window_date date"
_TIMED_EVENTS_SCHEMA = (
    "event_time timestamp, trx_count bigint, amount double, "
    "kafka_partition int, kafka_offset bigint, batch_time timestamp, user_id string, timing string"
)
_USER_SKETCHES_SCHEMA = (
    "filed_at timestamp, window_start timestamp, message_count bigint, users binary"
)

# 2 ** 13 registers: at most 8 KB per window, and a standard error of 1.2 percent.
_HLL_PRECISION = 13


def _watermark_shift(policy: Policy) -> int:
    """Return a window-aligned offset in seconds that shifts any four-digit year past 1970.

    Spark's watermark drops events from before the Unix epoch.
    """
    return 2_000 * 366 * DAY // policy.window_seconds * policy.window_seconds


class WindowUpsertJob(MicroBatchJob):
    """Upserts one row per window. The output table doubles as state, so windows of any age can be updated."""

    columns = (*VALIDATION_RESULT_COLUMNS, "amount")

    @cached_property
    def _table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.folder / "windows", _LIVE_TOTALS_SCHEMA, "window_date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_time_aggs = {
            "first_batch_time": F.min("batch_time"),
            "last_batch_time": F.max("batch_time"),
        }
        totals_df = tumbling_totals(
            accepted_events(batch_df, self.policy), self.policy, **batch_time_aggs
        )
        with cached(
            totals_df.withColumn("window_date", utc_date("window_start"))
        ) as deltas_df:
            existing_df = self._table.read().filter(self._table.is_date_of(deltas_df))
            agg_funcs = {
                "trx_count": F.sum,
                "total_amount": F.sum,
                "first_batch_time": F.min,
                "last_batch_time": F.max,
            }
            merge_keys = ["window_date", "window_start", "window_end"]
            self._table.replace_dates(
                merge_batch_aggregates(
                    existing_df, deltas_df, batch_id, merge_keys, agg_funcs
                )
            )

    def state(self) -> DataFrame:
        return self._table.read()

    def result(self) -> DataFrame:
        return self._table.read().drop("micro_batch", "window_date")


class ClosedWindowsJob(TwoStageJob):
    """Emits each window once, when the watermark passes its end, and then evicts it from state.

    A valid event never lags its batch time by more than the watermark delay, so none is dropped unless
    future-dated events advance the watermark. Those are stored separately in `events/timing=future`.
    """

    columns = (*VALIDATION_RESULT_COLUMNS, "amount")
    handed_split = "counted"

    @cached_property
    def hand_over(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.folder / "events", _TIMED_EVENTS_SCHEMA, split_by="timing"
        )

    @cached_property
    def published(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.folder / "closed_windows", _TOTALS_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate counted events to one row per second so the second stage's input does not grow
        # with traffic. Future-dated events keep their identifying columns, so each remains a separate row.
        is_future = col("event_time") > col("batch_time")
        timing = when(is_future, "future").otherwise("counted").alias("timing")
        id_cols = [
            when(is_future, col(name)).alias(name)
            for name in (*PROCESSING_ORDER, "user_id")
        ]
        grouped_by_second = accepted_events(batch_df, self.policy).groupBy(
            "event_time", timing, *id_cols
        )
        self.hand_over.append(
            grouped_by_second.agg(
                count("*").alias("trx_count"), F.sum("amount").alias("amount")
            ),
            batch_id,
        )

    def second_stage(self, staged_df: DataFrame) -> DataStreamWriter:
        shifted_df = staged_df.withColumn(
            "event_time", add_seconds("event_time", _watermark_shift(self.policy))
        )
        watermarked_df = shifted_df.withWatermark(
            "event_time", f"{self.policy.lateness_seconds} seconds"
        )
        return tumbling_totals(
            watermarked_df, self.policy, trx_count=F.sum("trx_count")
        ).writeStream.outputMode("append")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        window_bounds = {
            name: add_seconds(name, -_watermark_shift(self.policy))
            for name in ("window_start", "window_end")
        }
        self.published.append(batch_df.withColumns(window_bounds), batch_id)

    def result(self) -> DataFrame:
        return self.published.read()


class WindowUsersJob(MicroBatchJob):
    """Estimates distinct users per window using a fixed-size HyperLogLog sketch in Spark's state store.

    State is keyed by the earlier of event time and batch time. That timestamp never exceeds processing
    time, so its watermark can evict old state without dropping valid events as late.
    """

    output_mode = "update"

    @cached_property
    def _sketches(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "user_sketches",
            _USER_SKETCHES_SCHEMA,
            ["filed_at", "window_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_seconds = self.policy.window_seconds
        shift_seconds = _watermark_shift(self.policy)
        return (
            screen(stream, self.policy)
            .filter(isnull("error_reason"))
            .select(
                "user_id",
                add_seconds(least("event_time", "batch_time"), shift_seconds).alias(
                    "filed_at"
                ),
                floor_time("event_time", window_seconds).alias("window_start"),
            )
            .withWatermark("filed_at", f"{self.policy.lateness_seconds} seconds")
            .groupBy(window("filed_at", f"{window_seconds} seconds"), "window_start")
            .agg(
                count("*").alias("message_count"),
                hll_sketch_agg("user_id", _HLL_PRECISION).alias("users"),
            )
            .withColumn("filed_at", add_seconds("window.start", -shift_seconds))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sketches.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        window_end = add_seconds("window_start", self.policy.window_seconds).alias(
            "window_end"
        )
        user_estimate = hll_sketch_estimate(hll_union_agg("users")).alias(
            "user_estimate"
        )
        grouped_by_window = self._sketches.read().groupBy("window_start", window_end)
        return grouped_by_window.agg(
            F.sum("message_count").alias("message_count"), user_estimate
        )


def stream_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted one-minute totals after replaying the full input with a mid-stream restart."""
    path = new_run_path(spark, "window-upsert")
    with replayed(read_archived_input(spark, data_dir)) as playback:
        for stream in playback:
            WindowUpsertJob(spark, path).start(stream).finish()
    return WindowUpsertJob(spark, path).result()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute windows finalized by a three-minute watermark, each emitted once."""
    return replay_input(ClosedWindowsJob, spark, data_dir)


def stream_window_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid message count (before deduplication) and estimated distinct users per one-minute window."""
    return replay_input(WindowUsersJob, spark, data_dir)

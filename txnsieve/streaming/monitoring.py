"""Data quality and streaming query progress metrics for dashboards and alerts."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable
from functools import cached_property
from uuid import UUID

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    stack,
    substr,
    try_divide,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from txnsieve.config import DUPLICATE_EVENT
from txnsieve.functions.labels import outcome_label
from txnsieve.functions.times import MINUTE, floor_time, utc_date
from txnsieve.operators.classification import VALIDATION_RESULT_COLUMNS, accepted_events
from txnsieve.operators.lookup import TableSize, estimate_table_size
from txnsieve.operators.running import with_running_aggregates, total
from txnsieve.sinks.batches import merge_batch_aggregates
from txnsieve.sinks.dated import DatePartitionedTable
from txnsieve.streaming.job import (
    MicroBatchJob,
    read_archived_input,
    replay_input,
    replayed,
)
from txnsieve.streaming.validator import TransactionJob
from txnsieve.workspace import Folder, cached, new_run_path

_COUNTERS_SCHEMA = (
    "arrival_minute timestamp, outcome string, message_count bigint, value_bytes bigint, "
    "max_delay_seconds bigint, cumulative_count bigint, micro_batch bigint, arrival_date date"
)

# The exported fields of Spark's progress records, plus the custom gauges recorded for watched jobs.
_PROGRESS_SCHEMA = """
    name string, batchId bigint, timestamp timestamp, numInputRows bigint,
    durationMs struct<triggerExecution:bigint, addBatch:bigint>,
    sources array<struct<metrics:struct<maxOffsetsBehindLatest:string>>>,
    stateOperators array<struct<numRowsTotal:bigint, memoryUsedBytes:bigint, numRowsDroppedByWatermark:bigint>>,
    observedMetrics struct<arrivals:struct<newest_millis:bigint>>,
    gauges struct<state_rows:bigint, state_bytes:bigint, backlog:bigint>
"""
_DRAIN_SECONDS = 60


class QualityMetricsJob(MicroBatchJob):
    """Maintains counters per arrival minute and outcome, with each outcome's cumulative count across restarts."""

    columns = (
        *VALIDATION_RESULT_COLUMNS,
        "kafka_timestamp",
        "kafka_value",
        "delay_seconds",
    )

    @cached_property
    def _table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.folder / "quality_metrics", _COUNTERS_SCHEMA, "arrival_date"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        with_size_df = (
            super()
            .prepare(stream)
            .withColumn("value_bytes", zeroifnull(octet_length("kafka_value")))
        )
        return with_size_df.drop("kafka_value")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = {
            "arrival_date": utc_date("kafka_timestamp"),
            "arrival_minute": floor_time("kafka_timestamp", MINUTE),
            "outcome": outcome_label(),
        }
        grouped_by_delay = (
            self._ledger(batch_df)
            .withColumns(group_keys)
            .groupBy(*group_keys, "delay_seconds")
        )
        net_totals_df = grouped_by_delay.agg(
            F.sum("messages").alias("messages"),
            F.sum(col("messages") * col("value_bytes")).alias("value_bytes"),
        )
        grouped = net_totals_df.filter("messages > 0").groupBy(*group_keys)
        counters_df = grouped.agg(
            F.sum("messages").alias("message_count"),
            F.sum("value_bytes").alias("value_bytes"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
        with cached(batch_df), cached(counters_df):
            (min_date,) = counters_df.agg(F.min("arrival_date")).first()
            existing_df = self._table.read()
            is_affected = col("arrival_date") >= lit(min_date)
            merge_funcs = {
                "message_count": F.sum,
                "value_bytes": F.sum,
                "max_delay_seconds": F.max,
            }
            merged_df = merge_batch_aggregates(
                existing_df.filter(is_affected),
                counters_df,
                batch_id,
                list(group_keys),
                merge_funcs,
            )
            # Earlier partitions seed the running total with one row per date and outcome, and are not rewritten.
            prior_groups = existing_df.filter(~is_affected).groupBy(
                "arrival_date", "outcome"
            )
            prior_totals_df = prior_groups.agg(
                F.sum("message_count").alias("message_count")
            )
            cumulative_df = with_running_aggregates(
                merged_df.unionByName(prior_totals_df, allowMissingColumns=True),
                keys=["outcome"],
                order=["arrival_minute"],
                block=col("arrival_date"),
                through={"cumulative_count": total("message_count")},
            )
            self._table.replace_dates(cumulative_df.filter(is_affected))

    def state(self) -> DataFrame:
        return self._table.read()

    def result(self) -> DataFrame:
        return self._table.read().drop("micro_batch", "arrival_date")

    def _ledger(self, events: DataFrame) -> DataFrame:
        """Return count deltas: count error-free messages as duplicates, then reclassify the accepted ones as valid."""
        metric_columns = ("kafka_timestamp", "value_bytes", "delay_seconds")
        provisional_df = events.select(
            *metric_columns, coalesce("error_reason", lit(DUPLICATE_EVENT)), lit(1)
        )
        deltas = stack(lit(2), lit(DUPLICATE_EVENT), lit(-1), lit(None), lit(1))
        adjustments_df = accepted_events(events, self.policy, metric_columns).select(
            *metric_columns, deltas
        )
        return provisional_df.union(adjustments_df).toDF(
            *metric_columns, "error_reason", "messages"
        )


def observe_arrivals(messages: DataFrame) -> DataFrame:
    """Add the latest arrival time as an observed metric, used to compute input lag for each query on this stream."""
    return messages.observe(
        "arrivals", F.max(unix_millis("kafka_timestamp")).alias("newest_millis")
    )


class ProgressRecorder(StreamingQueryListener):
    """A context-managed listener that writes one progress record per micro-batch for every job under `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jobs = Folder(spark, path)
        self._records = (self._jobs / "progress").create()
        self._running: set[UUID] = set()
        self._changed = threading.Condition()
        self._gauges: dict[tuple[str, int], dict[str, int | None]] = {}

    def watch(
        self, job: MicroBatchJob, get_backlog: Callable[[], int] | None = None
    ) -> None:
        """Record extra gauges on each trigger that Spark does not track: the job's state table size and backlog."""

        def record_gauges(batch_id: int) -> None:
            size = (
                TableSize(0, 0)
                if (state := job.state()) is None
                else estimate_table_size(state)
            )
            gauges = {
                "state_rows": size.rows,
                "state_bytes": size.bytes,
                "backlog": get_backlog() if get_backlog else None,
            }
            self._gauges[job.query_name(), batch_id] = gauges

        job.observer = record_gauges

    def __enter__(self) -> ProgressRecorder:
        self._jobs.spark.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        # Listener events are asynchronous but ordered, so a query's termination event follows its last progress event.
        with self._changed:
            self._changed.wait_for(lambda: not self._running, _DRAIN_SECONDS)
        self._jobs.spark.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if (event.name or "").startswith(
            (f"{self._jobs.path}/", f"{self._jobs.path}#")
        ):
            with self._changed:
                self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId in self._running and "addBatch" in progress.durationMs:
            record = {
                **json.loads(progress.json),
                "gauges": self._gauges.pop((progress.name, progress.batchId), None),
            }
            self._records.write_file(
                f"{progress.runId}-{progress.batchId}.json", json.dumps(record)
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def metrics(self) -> DataFrame:
        """Return throughput, durations, lag and state size per query and micro-batch.

        `backlog` is the number of unread archived messages, or the maximum partition lag reported by the broker.
        """

        def sum_state_metric(metric: str) -> Column:
            return aggregate(
                f"stateOperators.{metric}",
                lit(0).cast("bigint"),
                lambda acc, x: acc + x,
            )

        broker_backlog = get("sources", 0)["metrics"]["maxOffsetsBehindLatest"].cast(
            "bigint"
        )
        duration = col("durationMs.triggerExecution")
        lag_millis = unix_millis("timestamp") - col(
            "observedMetrics.arrivals.newest_millis"
        )
        progress_df = self._jobs.spark.read.schema(_PROGRESS_SCHEMA).json(
            self._records.path
        )
        return progress_df.select(
            substr("name", lit(len(self._jobs.path) + 2)).alias("query"),
            col("batchId").alias("micro_batch"),
            col("timestamp").alias("triggered_at"),
            col("numInputRows").alias("input_rows"),
            try_divide(col("numInputRows") * 1_000, duration).alias("rows_per_second"),
            duration.alias("duration_ms"),
            col("durationMs.addBatch").alias("processing_ms"),
            (lag_millis / 1_000).alias("input_lag_seconds"),
            coalesce("gauges.backlog", broker_backlog).alias("backlog"),
            (sum_state_metric("numRowsTotal") + zeroifnull("gauges.state_rows")).alias(
                "state_rows"
            ),
            (
                sum_state_metric("memoryUsedBytes") + zeroifnull("gauges.state_bytes")
            ).alias("state_bytes"),
            sum_state_metric("numRowsDroppedByWatermark").alias("rows_dropped"),
        )


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message count, bytes, maximum delay and cumulative count per arrival minute and outcome."""
    return replay_input(QualityMetricsJob, spark, data_dir)


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's throughput, durations, input lag, backlog and state size for each trigger."""
    path = new_run_path(spark, "monitored-job")
    job = TransactionJob(spark, f"{path}/validate")
    with replayed(read_archived_input(spark, data_dir)) as playback, ProgressRecorder(
        spark, path
    ) as recorder:
        recorder.watch(job, playback.backlog)
        job.replay(map(observe_arrivals, playback))
    return recorder.metrics()

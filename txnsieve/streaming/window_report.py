"""Streaming report of per-batch counts and window totals, with running totals since the job first started."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, now, when

from txnsieve.config import Policy
from txnsieve.functions.labels import format_amount_cell
from txnsieve.functions.times import add_seconds, floor_time
from txnsieve.operators.classification import VALIDATION_RESULT_COLUMNS, accepted_events
from txnsieve.operators.windows import build_window_report_lines
from txnsieve.sinks.batches import AppendOnlyTable, MicroBatchState
from txnsieve.streaming import console
from txnsieve.streaming.job import MicroBatchJob, replay_input
from txnsieve.workspace import Folder

# Message totals per batch and window. Rejected messages are counted in a row with a null window.
_BATCH_TOTALS_SCHEMA = "batch_time timestamp, window_start timestamp, trx_count bigint, total_amount double"
_LINE_SCHEMA = (
    "batch_time timestamp, window_start timestamp, window_end timestamp, window_label string, trx_count bigint, "
    "total_amount double, window_running_total double, batch_trx_count bigint, running_total double"
)


def _count_messages_per_batch(batch_totals_df: DataFrame) -> DataFrame:
    total_count = F.sum("trx_count")
    valid_count = F.sum(when(isnull("window_start"), 0).otherwise(col("trx_count")))
    return batch_totals_df.groupBy("batch_time").agg(
        total_count.alias("total_count"),
        valid_count.alias("valid_count"),
        (total_count - valid_count).alias("invalid_count"),
    )


class BatchReport:
    """Stores one report row per batch and window, and maintains running totals across micro-batches.

    Each micro-batch is scanned once into a small aggregate table, from which everything else is derived.
    The state has one row per window that can still receive on-time events, plus one null-window row
    with the sum of all expired windows, so it does not grow over the lifetime of the job.
    """

    def __init__(self, folder: Folder, policy: Policy) -> None:
        self.lines = AppendOnlyTable(folder / "window_report", _LINE_SCHEMA)
        self.totals = MicroBatchState(
            folder / "state" / "window_totals",
            "window_start timestamp, total_amount double",
        )
        self._tallies = AppendOnlyTable(folder / "batch_tallies", _BATCH_TOTALS_SCHEMA)
        self._policy = policy

    def add(self, classified_df: DataFrame, batch_id: int) -> None:
        """Idempotently add a micro-batch to the report. Events must have their final `is_valid` value."""
        is_valid = col("is_valid")
        window_start = when(
            is_valid, floor_time("event_time", self._policy.window_seconds)
        ).alias("window_start")
        batch_totals_df = classified_df.groupBy("batch_time", window_start).agg(
            count("*").alias("trx_count"),
            F.sum(when(is_valid, col("amount"))).alias("total_amount"),
        )
        self._tallies.append(batch_totals_df, batch_id)

        valid_totals_df = self._tallies.read_batch(batch_id).filter(
            isnotnull("window_start")
        )
        combined_totals_df = valid_totals_df.unionByName(
            self.totals.before(batch_id), allowMissingColumns=True
        )
        report_df = build_window_report_lines(combined_totals_df, self._policy)
        self.lines.append(
            report_df.sortWithinPartitions("batch_time", "window_start"), batch_id
        )
        self.totals.save(self._carried_forward(combined_totals_df), batch_id)
        self.show(batch_id)

    def is_complete(self, batch_id: int) -> bool:
        """Return whether `add` finished writing the current micro-batch. The totals are saved last."""
        return self.totals.is_saved(batch_id)

    def counts(self, batch_id: int | None = None) -> DataFrame:
        """Return total, valid and invalid message counts per batch, optionally limited to one micro-batch."""
        return _count_messages_per_batch(
            self._tallies.read()
            if batch_id is None
            else self._tallies.read_batch(batch_id)
        )

    def _carried_forward(self, totals_df: DataFrame) -> DataFrame:
        ttl_seconds = self._policy.lateness_seconds + self._policy.window_seconds
        # Cap at the current time, since backlog batches can be processed before their assigned batch times.
        processing_time = when(F.max("batch_time") > now(), now()).otherwise(
            F.max("batch_time")
        )
        is_expired = (
            col("window_start")
            <= totals_df.agg(add_seconds(processing_time, -ttl_seconds)).scalar()
        )
        merged_df = totals_df.withColumn(
            "window_start", when(is_expired, None).otherwise(col("window_start"))
        )
        return merged_df.groupBy("window_start").agg(
            F.sum("total_amount").alias("total_amount")
        )

    def show(self, batch_id: int) -> None:
        """Log a micro-batch's stored counts and window totals, if the log level is enabled."""
        if not console.is_log_level_enabled():
            return
        console.log_tail(
            f"counts of micro-batch {batch_id}", self.counts(batch_id), ["batch_time"]
        )
        amount_cols = [
            format_amount_cell(col(name)).alias(name)
            for name in ("total_amount", "running_total")
        ]
        windows_df = self.lines.read_batch(batch_id).select(
            "batch_time", "window_label", "trx_count", *amount_cols
        )
        console.log_tail(
            f"windows of micro-batch {batch_id}",
            windows_df,
            ["batch_time", "window_label"],
        )


class WindowReportJob(MicroBatchJob):
    """Produces only the window report, without routing any messages."""

    columns = (*VALIDATION_RESULT_COLUMNS, "amount")

    @cached_property
    def _report(self) -> BatchReport:
        return BatchReport(self.folder, self.policy)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._report.add(
            accepted_events(batch_df, self.policy).withColumn("is_valid", lit(True)),
            batch_id,
        )

    def state(self) -> DataFrame:
        return self._report.totals.latest()

    def result(self) -> DataFrame:
        return self._report.lines.read()


def stream_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming report of valid payment totals per batch and one-minute window, with running totals."""
    return replay_input(WindowReportJob, spark, data_dir)

"""Per-batch insertion and eviction metrics for sizing the cross-batch deduplication state."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    max_by,
    stack,
    when,
    zeroifnull,
)

from txnsieve.functions.times import HOUR, period_number
from txnsieve.operators.running import max_aggregate, with_running_aggregates, total
from txnsieve.sinks.batches import AppendOnlyTable
from txnsieve.streaming.job import read_archived_input, replay_with_restart, replayed
from txnsieve.streaming.stateful_routing import CrossBatchDedupJob
from txnsieve.workspace import cached, new_run_path

_METRICS_SCHEMA = (
    "batch_time timestamp, input_rows bigint, backlog bigint, "
    "added_rows bigint, forgotten_rows bigint, state_rows bigint"
)


class StateMetricsJob(CrossBatchDedupJob):
    """Deduplicates payments across batches and records each batch's input count, backlog and state changes.

    After each micro-batch, the latest `state_rows` is reconciled with the stored state; a mismatch fails the job.
    """

    # Callback returning the number of messages pending after the current micro-batch. If unset, `backlog` is null.
    waiting: Callable[[], int] | None = None

    @cached_property
    def _metrics(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.folder / "state_metrics", _METRICS_SCHEMA)

    def remember(self, batch_df: DataFrame, payments: DataFrame, batch_id: int) -> None:
        super().remember(batch_df, payments, batch_id)
        with cached(self._timeline(batch_df, payments)) as timeline_df, cached(
            _cumulative_totals_per_batch(timeline_df)
        ) as totals_df:
            metrics_df = _with_backlog_and_state(
                totals_df,
                self.seen.before(batch_id).count(),
                self.waiting and self.waiting(),
            )
            self._metrics.append(metrics_df, batch_id)

        (reported_count,) = (
            self._metrics.read_batch(batch_id)
            .agg(max_by("state_rows", "batch_time"))
            .first()
        )
        if reported_count is not None and reported_count != (
            actual_count := self.state().count()
        ):
            raise RuntimeError(
                f"micro-batch {batch_id} reports {reported_count:,} remembered payments but holds {actual_count:,}"
            )

    def result(self) -> DataFrame:
        return self._metrics.read()

    def _timeline(self, batch_df: DataFrame, payments: DataFrame) -> DataFrame:
        """Count input messages, state insertions and state expirations per timestamp (`moment`).

        The result grows with the time range of the micro-batch, not with its message volume.
        """
        accepted_at = when(col("is_new"), col("batch_time"))
        expires_at = greatest(accepted_at, self.forgettable_from())
        state_changes_df = payments.select(
            stack(lit(2), lit("added"), accepted_at, lit("due"), expires_at)
        )
        events = batch_df.select(
            lit("input").alias("kind"), col("batch_time").alias("moment")
        ).union(state_changes_df)
        count_exprs = [
            count_if(col("kind") == kind).alias(f"{kind}_rows")
            for kind in ("input", "added", "due")
        ]
        return events.filter(isnotnull("moment")).groupBy("moment").agg(*count_exprs)


def _cumulative_totals_per_batch(timeline_df: DataFrame) -> DataFrame:
    """Return the timeline's running totals as of each batch time."""
    cumulative_df = with_running_aggregates(
        timeline_df,
        order=["moment"],
        block=period_number("moment", HOUR),
        through={
            f"{kind}_so_far": total(f"{kind}_rows")
            for kind in ("input", "added", "due")
        },
        overall={"all_input": total("input_rows")},
    )
    return cumulative_df.filter("input_rows > 0").withColumnRenamed(
        "moment", "batch_time"
    )


def _with_backlog_and_state(
    totals_df: DataFrame, initial_state_rows: int, pending_count: int | None
) -> DataFrame:
    """Add backlog and state metrics. Rows that expire between two batches count as evicted by the later one."""
    hour_bucket = period_number("batch_time", HOUR)
    with_previous_df = with_running_aggregates(
        totals_df,
        order=["batch_time"],
        block=hour_bucket,
        before={"due_before": max_aggregate("due_so_far")},
    )
    return with_previous_df.withColumns(
        {
            "backlog": col("all_input")
            - col("input_so_far")
            + lit(pending_count).cast("bigint"),
            "forgotten_rows": col("due_so_far") - zeroifnull("due_before"),
            "state_rows": initial_state_rows + col("added_so_far") - col("due_so_far"),
        }
    )


def stream_state_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch input, backlog and deduplication state metrics across a job restart."""
    path = new_run_path(spark, "state-metrics")
    with replayed(read_archived_input(spark, data_dir)) as playback:

        def create_job() -> StateMetricsJob:
            job = StateMetricsJob(spark, path)
            job.waiting = playback.backlog
            return job

        return replay_with_restart(create_job, playback)

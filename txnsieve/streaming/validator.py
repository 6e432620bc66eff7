"""The main job: validate each message, route it to the valid output or dead-letter queue (DLQ), and write reports."""

import logging
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnsieve.config import (
    DEFAULT_POLICY,
    MESSAGES_PER_TRIGGER,
    TRIGGER_SECONDS,
    Policy,
)
from txnsieve.operators.classification import reject_duplicates, screen, with_wall_clock
from txnsieve.operators.routing import with_outgoing_message, with_route
from txnsieve.plans.reporting.batches import build_detail_lines
from txnsieve.plans.reporting.rate_limit import with_rate_limited_batches
from txnsieve.schemas import POSITION_COLUMNS, SINK_FIELDS
from txnsieve.sinks.outputs import FileRoutingSink, KafkaOutputs, RoutingSink
from txnsieve.sources.kafka import KafkaSource
from txnsieve.sources.replay import Replay
from txnsieve.streaming import console
from txnsieve.streaming.detail_report import DetailReport
from txnsieve.streaming.job import (
    MicroBatchJob,
    RunningJob,
    read_archived_input,
    replay_input,
    replay_with_restart,
    replayed,
)
from txnsieve.streaming.window_report import BatchReport
from txnsieve.workspace import cached, new_run_path

log = logging.getLogger(__name__)


class RoutingJob(MicroBatchJob):
    """Classifies messages and routes each to exactly one output: by default, a directory under `<path>/outputs`."""

    columns = ("batch_time", *(field for field in SINK_FIELDS if field != "is_valid"))

    # JSON fields of an outgoing message. Subclasses may add fields that explain their validation results.
    members: Mapping[str, str] = SINK_FIELDS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: Policy = DEFAULT_POLICY,
        outputs: RoutingSink | None = None,
    ) -> None:
        super().__init__(spark, path, policy)
        self.outputs = outputs or FileRoutingSink(self.folder / "outputs")

    def classify(self, events_df: DataFrame) -> DataFrame:
        """Reject duplicates and assign routes. `events_df` is read twice, so it should be cached."""
        return with_route(reject_duplicates(events_df, self.policy))

    def send(self, classified_df: DataFrame, batch_id: int) -> None:
        self.outputs.send(with_outgoing_message(classified_df, self.members), batch_id)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.send(self.classify(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.outputs.read(self.members)


class TransactionJob(RoutingJob):
    """Routes messages, then stores and logs each batch's counts, window totals and running total.

    Per-message detail rows are also logged at DEBUG level. If `keeps_details` is set, all detail rows
    are stored in `details` with their batch number and counts, regardless of batch size.
    """

    keeps_details = False

    @cached_property
    def report(self) -> BatchReport:
        return BatchReport(self.folder, self.policy)

    @cached_property
    def details(self) -> DetailReport:
        return DetailReport(self.folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._is_stored(batch_id):
            log.info("micro-batch %d was stored in full before the restart", batch_id)
            self.report.show(batch_id)
            return
        with cached(batch_df):
            if batch_df.isEmpty():
                log.info("micro-batch %d is empty", batch_id)
                return
            with cached(self.classify(batch_df)) as classified_df:
                self.send(classified_df, batch_id)
                self._report(classified_df, batch_id)

    def state(self) -> DataFrame:
        return self.report.totals.latest()

    def _is_stored(self, batch_id: int) -> bool:
        """Return whether a previous attempt completed all writes. Reports are written only after all messages are sent."""
        reports = (self.report, self.details) if self.keeps_details else (self.report,)
        return all(
            report.is_complete(batch_id) for report in reports
        ) and self.outputs.has_received(batch_id)

    def _report(self, classified_df: DataFrame, batch_id: int) -> None:
        if console.is_log_level_enabled(logging.DEBUG):
            title = f"messages of micro-batch {batch_id}"
            console.log_tail(
                title,
                build_detail_lines(classified_df),
                ["batch_time", *POSITION_COLUMNS],
                logging.DEBUG,
            )
        self.report.add(classified_df, batch_id)
        if self.keeps_details:
            self.details.add(classified_df, self.report.counts(batch_id), batch_id)


class DetailReportJob(TransactionJob):
    """Variant of the main job that stores the per-message detail report and returns it as its result."""

    keeps_details = True

    def result(self) -> DataFrame:
        return self.details.read()


class BacklogJob(TransactionJob):
    """Variant of the main job that preserves preassigned batches but checks lateness against wall-clock time."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        validated_df = screen(
            with_wall_clock(stream.withColumn("own_batch", col("batch_time"))),
            self.policy,
        )
        return validated_df.withColumn("batch_time", col("own_batch")).select(
            *self.columns
        )


def process_backlog(
    messages_df: DataFrame,
    path: str,
    max_batch_size: int = MESSAGES_PER_TRIGGER,
    max_rows_per_trigger: int | None = None,
) -> BacklogJob:
    """Route stored messages as the live job would: in batches of up to `max_batch_size`, with wall-clock lateness.

    A micro-batch can contain many of these batches but never splits one, so validation results are
    independent of `max_rows_per_trigger`, input size and cluster size.
    """
    job = BacklogJob(messages_df.sparkSession, path)
    replay = Replay(max_rows_per_trigger, time_column="batch_time")
    with replayed(
        with_rate_limited_batches(messages_df, max_batch_size), replay
    ) as playback:
        job.replay(playback)
    return job


def start_live_job(
    spark: SparkSession, bootstrap_servers: str, path: str
) -> RunningJob:
    """Start the main job with the default Kafka topics and trigger interval. It runs until stopped."""
    job = TransactionJob(spark, path, outputs=KafkaOutputs(spark, bootstrap_servers))
    return job.start(KafkaSource(bootstrap_servers).stream(spark), TRIGGER_SECONDS)


def transaction_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input topic through the main job and read every message back from the two outputs."""
    return replay_input(TransactionJob, spark, data_dir)


def stream_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with a mid-stream restart and return each message's detail row, with batch number and counts."""
    with replayed(read_archived_input(spark, data_dir)) as playback:
        return replay_with_restart(
            partial(DetailReportJob, spark, new_run_path(spark, "detail-report")),
            playback,
        )


def live_clock_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with its live settings: at most 200 messages per batch and wall-clock lateness checks.

    Replaying the archive shows how a live consumer would handle that backlog today: events older
    than the lateness threshold go to the DLQ. To run continuously against live topics, use
    `start_live_job` or `txnsieve stream --bootstrap-servers`.
    """
    return process_backlog(
        read_archived_input(spark, data_dir), new_run_path(spark, "live-clock")
    ).result()

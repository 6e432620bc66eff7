"""Base classes and helpers for streaming jobs: startup, shutdown and archive replay."""

import logging
import signal
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnsieve.config import DEFAULT_POLICY, Policy
from txnsieve.operators.classification import screen
from txnsieve.sinks.batches import AppendOnlyTable
from txnsieve.sources.files import stream_archived_messages
from txnsieve.sources.replay import Playback, Replay
from txnsieve.sources.tables import read_table, table_path
from txnsieve.workspace import Folder, new_run_path, scratch

log = logging.getLogger(__name__)

POLL_SECONDS = 0.1
STOP_GRACE_SECONDS = 60

# Settings for the cloned session in which a streaming query runs its micro-batches.
_MICRO_BATCH_CONF = {
    # A micro-batch is only cached for seconds, and compressing it costs more than rereading it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Otherwise every cached plan gets a new class loader, and its generated code is recompiled on each trigger.
    "spark.sql.artifact.isolation.enabled": "false",
}


def _last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None


def serve(run: Callable[[threading.Event], None]) -> int:
    """Call `run` as a service, with a stop event set on SIGINT or SIGTERM; return the process exit code."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        run(stop_event)
    except StreamingQueryException:
        log.exception(
            "the job failed; it will resume from its checkpoint when started again"
        )
        return 1
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    log.info("the job stopped cleanly")
    return 0


@dataclass(frozen=True)
class RunningJob:
    """A started job's queries, with an optional `afterwards` callback that runs once their input is exhausted."""

    queries: Sequence[StreamingQuery]
    afterwards: Callable[[], None] | None = None

    def stop(self) -> None:
        """Stop all queries immediately. An interrupted micro-batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()

    def wind_down(self, grace_seconds: float = STOP_GRACE_SECONDS) -> None:
        """Gracefully stop each query once its current micro-batch completes or the grace period expires."""
        deadline = time.monotonic() + grace_seconds
        for query in self.queries:
            last_completed_id = _last_batch_id(query)
            while (
                query.isActive
                and query.status["isTriggerActive"]
                and time.monotonic() < deadline
            ):
                if _last_batch_id(query) != last_completed_id:
                    break
                time.sleep(POLL_SECONDS / 10)
            query.stop()

    def finish(self, stop_event: threading.Event | None = None) -> None:
        """Block until the input is exhausted or `stop_event` is set. If any query fails, stop them all and raise."""
        stop_event = stop_event or threading.Event()
        try:
            while active_queries := [query for query in self.queries if query.isActive]:
                self.raise_any_failure()
                if stop_event.is_set():
                    self.wind_down()
                    return
                active_queries[0].awaitTermination(POLL_SECONDS)
            self.raise_any_failure()
        finally:
            self.stop()
        if self.afterwards:
            self.afterwards()

    def serve(self) -> int:
        """Run as a service until the input ends or SIGINT or SIGTERM is received; return the process exit code."""
        return serve(self.finish)

    def raise_any_failure(self) -> None:
        for query in self.queries:
            if failure := query.exception():
                raise failure


class StreamJob(ABC):
    """A streaming job that stores everything it needs for a restart under `path`."""

    def __init__(
        self, spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.policy = policy

    @abstractmethod
    def start(
        self, stream: DataFrame, trigger_seconds: float | None = None
    ) -> RunningJob:
        """Start or resume from the checkpoint. Without a trigger interval, process the available input and stop."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def replay(
        self,
        playback: Iterable[DataFrame],
        stop_event: threading.Event | None = None,
        trigger_seconds: float = 0,
    ) -> None:
        """Process the remaining slices of an archive, one per trigger, stopping early if `stop_event` is set."""
        stop_event = stop_event or threading.Event()
        for stream in playback:
            next_trigger = time.monotonic() + trigger_seconds
            self.start(stream).finish(stop_event)
            if stop_event.wait(next_trigger - time.monotonic()):
                return

    def query_name(self, step: str = "read") -> str:
        return f"{self.folder.path}#{step}"

    def _launch(
        self, writer: DataStreamWriter, step: str, trigger_seconds: float | None
    ) -> StreamingQuery:
        if trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
            )
        checkpoint = f"{self.folder.path}/checkpoints/{step}"
        return (
            writer.queryName(self.query_name(step))
            .option("checkpointLocation", checkpoint)
            .start()
        )


class MicroBatchJob(StreamJob):
    """A job that applies row-level transformations on the stream and does the rest in `foreachBatch`."""

    # The screened event columns that `process` needs. Spark cannot prune columns across `foreachBatch`.
    columns: Sequence[str] = ()
    output_mode = "append"
    # Callback invoked with the batch ID after each micro-batch is processed.
    observer: Callable[[int], None] | None = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.policy.duplicates_across_batches:
            raise ValueError(
                "only CrossBatchDedupJob remembers payments from one batch to the next"
            )
        return screen(stream, self.policy).select(*self.columns)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch. Implementations must be idempotent."""

    def state(self) -> DataFrame | None:
        """Return any table-backed state kept between micro-batches, separate from Spark's state store."""
        return None

    def start(
        self, stream: DataFrame, trigger_seconds: float | None = None
    ) -> RunningJob:
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_micro_batch)
        )
        return RunningJob([self._launch(writer, "read", trigger_seconds)])

    def _on_micro_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        for key, value in _MICRO_BATCH_CONF.items():
            batch_df.sparkSession.conf.set(key, value)
        self.process(batch_df, batch_id)
        if self.observer:
            self.observer(batch_id)


class TwoStageJob(MicroBatchJob):
    """A job that writes micro-batches to a staging table and aggregates them in a second, stateful stream.

    Deduplication ranks rows, which streaming DataFrames do not support, so Spark's state store and
    watermark can only be used downstream of it.
    """

    @property
    @abstractmethod
    def hand_over(self) -> AppendOnlyTable:
        """The staging table that `process` writes and the second stage reads as a stream."""

    # The staging table partition that the second stage reads, if the other partitions are final outputs.
    handed_split: str | None = None

    @abstractmethod
    def second_stage(self, staged_stream: DataFrame) -> DataStreamWriter:
        """Return a writer for the stateful stream over the staged rows, with its output mode set."""

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one second-stage micro-batch. Implementations must be idempotent."""

    def start(
        self, stream: DataFrame, trigger_seconds: float | None = None
    ) -> RunningJob:
        first_stage = super().start(stream, trigger_seconds)
        if trigger_seconds is None:
            return RunningJob(first_stage.queries, afterwards=self._catch_up)
        try:
            return RunningJob(
                [*first_stage.queries, self._start_second_stage(trigger_seconds)]
            )
        except Exception:
            first_stage.stop()
            raise

    def _catch_up(self) -> None:
        RunningJob([self._start_second_stage(None)]).finish()
        self.hand_over.prune(split=self.handed_split)

    def _start_second_stage(self, trigger_seconds: float | None) -> StreamingQuery:
        latest_staged_ids: list[int] = []

        def publish_and_prune(batch_df: DataFrame, batch_id: int) -> None:
            # Data present two micro-batches ago was listed by the previous one, which is now committed. Keep the
            # latest of those staged batches, since the first stage would stage it again if it were replayed.
            latest_staged_ids.append(self.hand_over.last_appended)
            if len(latest_staged_ids) > 2:
                self.hand_over.prune(
                    before=latest_staged_ids.pop(0), split=self.handed_split
                )
            self.publish(batch_df, batch_id)

        writer = self.second_stage(
            self.hand_over.follow(self.handed_split)
        ).foreachBatch(publish_and_prune)
        return self._launch(writer, "aggregate", trigger_seconds)


@contextmanager
def replayed(df: DataFrame, replay: Replay | None = None) -> Iterator[Playback]:
    """Stage `df` for replay in a temporary directory for the duration of the `with` block."""
    with scratch(df.sparkSession, "replay") as folder:
        yield (replay or Replay()).stage(df, folder.path)


def read_archived_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived input topic, dropping the Kafka key, which none of the replayed jobs use."""
    return read_table(spark, data_dir, "txn_messages").drop("kafka_key")


def run_over_input(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay the whole archived input topic through `job` and return its result."""
    with replayed(read_archived_input(job.spark, data_dir)) as playback:
        job.replay(playback)
    return job.result()


def replay_with_restart(
    job_factory: Callable[[], StreamJob], playback: Playback
) -> DataFrame:
    """Stop a job after the first slice, resume with a new instance on the same path, and return its result."""
    job_factory().replay(islice(playback, 1))
    restarted_job = job_factory()
    restarted_job.replay(playback)
    return restarted_job.result()


def replay_input(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Call `run_over_input` on a job with default settings and a new run directory."""
    return run_over_input(
        job_type(spark, new_run_path(spark, job_type.__name__)), data_dir
    )


def stream_input(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Like `replay_input`, but stream the archive files directly, for jobs that do not depend on message order."""
    job = job_type(spark, new_run_path(spark, job_type.__name__))
    job.start(
        stream_archived_messages(spark, table_path(data_dir, "txn_messages"))
    ).finish()
    return job.result()

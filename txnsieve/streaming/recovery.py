"""Resume processing after a crash or from another consumer group's committed offsets."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from txnsieve.config import DEFAULT_POLICY, Policy
from txnsieve.operators.copies import deduplicate_keep_first
from txnsieve.operators.lookup import LookupTable
from txnsieve.plans.broker.consumers import get_latest_commits
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sinks.side_outputs import append_missing
from txnsieve.sources.replay import Playback, Replay
from txnsieve.sources.tables import read_table
from txnsieve.streaming.job import read_archived_input, replayed
from txnsieve.streaming.validator import RoutingJob, TransactionJob
from txnsieve.workspace import materialize, new_run_path


class _CrashingJob(TransactionJob):
    """The main job with a failure injected after a given micro-batch is written but before it is committed."""

    def __init__(self, spark: SparkSession, path: str, crash_after: int) -> None:
        super().__init__(spark, path)
        self._crash_after = crash_after
        self.has_crashed = False

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        if batch_id == self._crash_after:
            self.has_crashed = True
            raise RuntimeError(
                f"recovery drill: planned failure after micro-batch {batch_id}"
            )


def simulate_crash_recovery(
    spark: SparkSession, playback: Playback, path: str, crash_after: int = 0
) -> TransactionJob:
    """Crash the main job between write and commit, resume it to completion, then rerun it with no new input.

    Use this to verify a new file system before storing outputs on it. Returns the recovered job.
    """
    crashing_job = _CrashingJob(spark, path, crash_after)
    try:
        crashing_job.replay(playback)
    except StreamingQueryException:
        if not crashing_job.has_crashed:
            raise
    recovered_job = TransactionJob(spark, path)
    recovered_job.replay(playback)
    recovered_job.replay(playback)
    return recovered_job


def take_over(
    messages: DataFrame,
    commits: DataFrame,
    group_id: str,
    path: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Route exactly the archived messages that consumer group `group_id` has not committed, and return the results.

    A partition with no commit starts at its earliest offset. Arrival order differs from offset order, so
    new offsets are only safe to append to `<path>/commits` once every message has been routed.
    A later call with the same `path` incrementally processes newly archived messages. It skips routed
    messages by exact partition and offset, so a message archived late, below a new commit, is not lost.
    """
    group_commits_df = get_latest_commits(
        commits.filter(col("consumer_group") == group_id)
    )
    start_offsets_df = materialize(
        group_commits_df.select(
            "kafka_partition", col("committed_offset").alias("start_offset")
        )
    )
    offset_lookup = LookupTable(start_offsets_df, ["kafka_partition"])
    pending_df = offset_lookup.join(messages, "left").filter(
        "start_offset IS NULL OR kafka_offset >= start_offset"
    )

    job = RoutingJob(messages.sparkSession, path, policy)
    replay = Replay(period_seconds=policy.batch_seconds)
    job.replay(
        replay.stage(pending_df.drop("start_offset", "kafka_key"), f"{path}/pending")
    )

    routed_df = materialize(
        offset_lookup.join(job.result(), "left").select(
            *POSITION_COLUMNS, "start_offset", "error_reason", "route"
        )
    )
    next_offsets_df = routed_df.select(
        "kafka_partition", (col("kafka_offset") + 1).alias("start_offset")
    ).union(start_offsets_df)
    end_offsets_df = next_offsets_df.groupBy("kafka_partition").agg(
        F.max("start_offset").alias("committed_offset")
    )
    new_commits_df = end_offsets_df.select(
        lit(group_id).alias("consumer_group"),
        "*",
        current_timestamp().alias("committed_at"),
    )
    append_missing(
        new_commits_df,
        f"{path}/commits",
        ["consumer_group", "kafka_partition", "committed_offset"],
    )
    return routed_df


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated output after a crash and two restarts, with the number of `copies` of each message."""
    with replayed(read_archived_input(spark, data_dir)) as playback:
        job = simulate_crash_recovery(
            spark, playback, new_run_path(spark, "recovery-drill")
        )
    return deduplicate_keep_first(
        job.result(),
        POSITION_COLUMNS,
        ["route"],
        ["error_reason", "amount"],
        copies=count("*"),
    )


def resume_from_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the stopped `validator` consumer group's committed offsets and route the remaining messages."""
    messages = read_table(spark, data_dir, "txn_messages")
    commits = read_table(spark, data_dir, "consumer_commits")
    return take_over(messages, commits, "validator", new_run_path(spark, "takeover"))

"""Retry dead letters as fixes arrive, until they pass validation or reach the retry limit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    isnotnull,
    isnull,
    last,
    lit,
    row_number,
    size,
    when,
)

from txnsieve.config import DEFAULT_POLICY, DLQ_ROUTE, Policy
from txnsieve.functions.checks import field_error
from txnsieve.operators.copies import deduplicate_keep_first
from txnsieve.operators.decoding import with_event_time
from txnsieve.operators.deliveries import SINK_POSITION, WRITE_ORDER, decode_deliveries
from txnsieve.operators.letters import FIX_ORDER, deduplicate_fixes
from txnsieve.operators.lookup import LookupTable
from txnsieve.schemas import PAYLOAD_FIELDS, POSITION_COLUMNS
from txnsieve.sinks.batches import AppendOnlyTable, KeyedTable
from txnsieve.sources.replay import Replay
from txnsieve.sources.tables import read_payloads, read_table
from txnsieve.streaming.job import MicroBatchJob, replayed
from txnsieve.workspace import cached, materialize, new_run_path

_DEAD_LETTER_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, user_id string, amount double, timestamp string, source string, "
    "used_fixes array<bigint>, last_reason string, settled_at timestamp, status string"
)
_INITIAL_BATCH_ID = -1


class LetterRetryJob(MicroBatchJob):
    """Applies a stream of fixes, in submission order, to the dead letters in `dlq` that fail field validation.

    Each fix counts as one attempt and is applied on top of earlier fixes. A dead letter is written once, to
    `settled/status=recovered` when it passes, or to `settled/status=parked` after `max_attempts` failures.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: Policy = DEFAULT_POLICY,
        *,
        dlq: DataFrame,
        max_attempts: int = 3,
    ) -> None:
        super().__init__(spark, path, policy)
        self._max_attempts = max_attempts
        self._letters = KeyedTable(
            self.folder / "letters", _DEAD_LETTER_SCHEMA, POSITION_COLUMNS
        )
        self.settled = AppendOnlyTable(
            self.folder / "settled", _DEAD_LETTER_SCHEMA, split_by="status"
        )

        readable_df = decode_deliveries(dlq, DLQ_ROUTE, *PAYLOAD_FIELDS).filter(
            "is_readable"
        )
        deliveries_df = materialize(
            readable_df.select(*POSITION_COLUMNS, *WRITE_ORDER, *PAYLOAD_FIELDS)
        )
        self._origins = LookupTable(
            deliveries_df.select(*SINK_POSITION, *POSITION_COLUMNS), SINK_POSITION
        )
        initial_state = {
            "used_fixes": array().cast("array<bigint>"),
            "submitted_at": lit(None).cast("timestamp"),
        }
        dead_letters_df = self._judged(
            deduplicate_keep_first(
                deliveries_df, POSITION_COLUMNS, WRITE_ORDER, PAYLOAD_FIELDS
            ).withColumns(initial_state)
        )
        self._letters.upsert(
            dead_letters_df.filter(isnotnull("last_reason")), _INITIAL_BATCH_ID
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("fix_note")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A dead letter can use at most `max_attempts` fixes, including duplicates of applied ones. Spark also
        # applies this limit before the shuffle, so a large number of fixes for one key does not cause skew.
        fix_rank = row_number().over(
            Window.partitionBy(*POSITION_COLUMNS).orderBy(*FIX_ORDER)
        )
        ranked_fixes_df = self._origins.join(
            deduplicate_fixes(batch_df), spread_by=["fix_id"]
        ).withColumn("turn", fix_rank)
        with cached(
            ranked_fixes_df.filter(col("turn") <= self._max_attempts)
        ) as eligible_fixes_df:
            self._retry(eligible_fixes_df, batch_id)

    def _retry(self, fixes_df: DataFrame, batch_id: int) -> None:
        fix_window = Window.partitionBy(*POSITION_COLUMNS).orderBy(*FIX_ORDER)
        waiting_df = self._letters.read(before=batch_id, only=fixes_df).filter(
            "status = 'waiting'"
        )
        unapplied_df = fixes_df.join(waiting_df, list(POSITION_COLUMNS)).filter(
            ~array_contains("used_fixes", col("fix_id"))
        )

        patched_fields = {
            name: coalesce(last(f"new_{name}", True).over(fix_window), name)
            for name in PAYLOAD_FIELDS
        }
        used_fixes = concat("used_fixes", collect_list("fix_id").over(fix_window))
        attempts_df = self._judged(
            unapplied_df.withColumns({**patched_fields, "used_fixes": used_fixes})
        )
        # Keep the first attempt that reached a terminal status, or the latest attempt if none did.
        outcome_window = Window.partitionBy(*POSITION_COLUMNS).orderBy(
            when(isnotnull("settled_at"), col("turn")).asc_nulls_last(), desc("turn")
        )
        outcomes_df = attempts_df.withColumn(
            "standing", row_number().over(outcome_window)
        ).filter("standing = 1")
        self._letters.upsert(outcomes_df, batch_id)
        self.settled.append(
            self._letters.changes(batch_id).filter(isnotnull("settled_at")), batch_id
        )

    def state(self) -> DataFrame:
        return self._letters.read()

    def result(self) -> DataFrame:
        attempts = size("used_fixes").alias("attempts")
        return self._letters.read().select(
            *POSITION_COLUMNS, "status", attempts, "last_reason", "settled_at"
        )

    def _judged(self, dead_letters_df: DataFrame) -> DataFrame:
        is_valid = isnull("last_reason")
        retries_exhausted = size("used_fixes") >= self._max_attempts
        validated_df = with_event_time(dead_letters_df).withColumn(
            "last_reason", field_error(self.policy)
        )
        return validated_df.withColumns(
            {
                "status": when(is_valid, "recovered")
                .when(retries_exhausted, "parked")
                .otherwise("waiting"),
                "settled_at": when(is_valid | retries_exhausted, col("submitted_at")),
            }
        )


def stream_dlq_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all fixes and return the status of each invalid dead letter: recovered, parked or waiting."""
    dlq = read_payloads(spark, data_dir, "dlq_messages")
    job = LetterRetryJob(spark, new_run_path(spark, "letter-retry"), dlq=dlq)
    fixes_df = read_table(spark, data_dir, "dlq_fixes").drop("fix_note")
    with replayed(
        fixes_df, Replay(time_column="submitted_at", identity=["fix_id"])
    ) as playback:
        job.replay(playback)
    return job.result()

"""Shift the timestamps of recorded traffic so that a job using wall-clock time does not reject it all as late."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, octet_length, replace, when

from txnsieve.functions.times import (
    MINUTE,
    add_seconds,
    format_event_time,
    period_number,
)
from txnsieve.operators.decoding import decode
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sinks.side_outputs import write_new_table
from txnsieve.sources.tables import read_payloads
from txnsieve.workspace import new_run_path

SIMULATION_START = datetime(2030, 1, 1, tzinfo=UTC)


def shift_message_timestamps(messages: DataFrame, seconds: int) -> DataFrame:
    """Shift each message's arrival time, and every occurrence of its payload timestamp, by `seconds`.

    Payloads are edited as bytes rather than re-serialized, which preserves their length and any malformed data. A payload
    is unchanged if its event time is missing, contains JSON escapes, or would no longer have a four-digit year.
    """
    value = col("kafka_value")
    original_timestamp = col("timestamp")
    shifted_timestamp = format_event_time(add_seconds("event_time", seconds))
    updated_value = when(
        length(shifted_timestamp) == length(original_timestamp),
        replace(value.cast("string"), original_timestamp, shifted_timestamp).cast(
            "binary"
        ),
    )
    updated_columns = {
        "kafka_timestamp": add_seconds("kafka_timestamp", seconds),
        "kafka_value": updated_value.otherwise(value),
    }
    return decode(messages).withColumns(updated_columns).select(*messages.columns)


def rebase_log_timestamps(
    messages: DataFrame, path: str, start: datetime | None = None
) -> DataFrame:
    """Write `messages` as a new log whose first arrival falls in the same minute as `start` (default: now).

    Shifting by whole minutes preserves batch and window membership and every message's validation result.
    A naive `start` is treated as UTC. Returns the stored log.
    """
    start = start or datetime.now(UTC)
    start_minute = int(start.replace(tzinfo=start.tzinfo or UTC).timestamp() // MINUTE)
    (shift_minutes,) = messages.agg(
        start_minute - period_number(F.min("kafka_timestamp"), MINUTE)
    ).first()
    return write_new_table(
        shift_message_timestamps(messages, (shift_minutes or 0) * MINUTE), path
    )


def input_restamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase the input topic to the start of 2030, preserving errors, delays and duplicates, and read back the new log."""
    log = rebase_log_timestamps(
        read_payloads(spark, data_dir),
        new_run_path(spark, "restamped-input"),
        SIMULATION_START,
    )
    value_bytes = octet_length("kafka_value").cast("bigint").alias("value_bytes")
    return decode(log).select(
        *POSITION_COLUMNS,
        "kafka_timestamp",
        "kafka_key",
        "raw_json",
        "event_time",
        value_bytes
    )

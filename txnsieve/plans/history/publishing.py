"""Replay stored payments to an input topic to seed a new environment or load-test a change."""

from pyspark.sql import DataFrame, SparkSession

from txnsieve.functions.times import format_event_time
from txnsieve.operators.routing import with_outgoing_message
from txnsieve.schemas import PAYLOAD_FIELDS, POSITION_COLUMNS
from txnsieve.sources.tables import read_table


def as_input_messages(history: DataFrame) -> DataFrame:
    """Serialize each stored payment to the `key` and JSON `value` a client would send, deduplicating reloaded rows."""
    payments = history.distinct().withColumn(
        "timestamp", format_event_time("event_time")
    )
    return with_outgoing_message(payments, PAYLOAD_FIELDS).select(
        *POSITION_COLUMNS, "key", "value"
    )


def encode_input_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every stored payment as an input topic message, keyed by user."""
    return as_input_messages(read_table(spark, data_dir, "txn_history"))

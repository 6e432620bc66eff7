"""Per-message results of each validation stage: decoding, field rules, lateness, classification and serialization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null

from txnsieve.config import DEFAULT_POLICY, STRICT_POLICY, Policy
from txnsieve.functions.checks import field_error
from txnsieve.operators.classification import (
    classify,
    validate_payments,
    reject_duplicates,
    screen,
)
from txnsieve.operators.decoding import decode
from txnsieve.operators.routing import (
    topic_for_route,
    with_outgoing_message,
    with_route,
)
from txnsieve.schemas import PAYLOAD_FIELDS, POSITION_COLUMNS, SINK_FIELDS
from txnsieve.sources.tables import read_payloads


def compare_policies(
    messages: DataFrame, proposed: Policy, baseline: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each message under two policies, using the same batches and parsing only once."""
    baseline_results = classify(messages, baseline).withColumnRenamed(
        "error_reason", "default_reason"
    )
    comparison = reject_duplicates(
        validate_payments(baseline_results, proposed), proposed
    )
    is_changed = ~equal_null("error_reason", "default_reason")
    return comparison.select(
        *POSITION_COLUMNS,
        "error_reason",
        "default_reason",
        is_changed.alias("is_changed")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each input message into raw JSON, payload fields and event time; unparseable values are null."""
    decoded = decode(read_payloads(spark, data_dir))
    return decoded.select(
        *POSITION_COLUMNS, "kafka_timestamp", "raw_json", *PAYLOAD_FIELDS, "event_time"
    )


def validate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first field rule each input message violates, if any. Lateness and duplicates are not checked."""
    validated = decode(read_payloads(spark, data_dir)).withColumn(
        "error_reason", field_error()
    )
    return with_route(validated).select(*POSITION_COLUMNS, "error_reason", "is_valid")


def flag_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's delay relative to its batch time. Field error codes take precedence over lateness."""
    events = screen(read_payloads(spark, data_dir))
    return events.select(
        *POSITION_COLUMNS, "batch_time", "delay_seconds", "is_late", "error_reason"
    )


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and route each input message as the streaming job would, without writing any output."""
    return classify(read_payloads(spark, data_dir)).select(
        *SINK_FIELDS, "route", "batch_time"
    )


def encode_sink_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination topic and serialized JSON value for each input message."""
    outgoing = with_outgoing_message(classify(read_payloads(spark, data_dir)))
    return outgoing.select(
        *POSITION_COLUMNS, topic_for_route(), col("value").alias("json_value")
    )


def strict_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of requiring a source and deduplicating valid messages across batches."""
    return compare_policies(read_payloads(spark, data_dir), STRICT_POLICY)

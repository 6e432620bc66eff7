"""Read messages delivered to the valid and dead-letter topics.

Delivery is at-least-once, so the same input message (identified by its origin, the decoded
`kafka_partition` and `kafka_offset`) can appear multiple times, even in both topics.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from txnsieve.config import DLQ_ROUTE, VALID_ROUTE
from txnsieve.functions.json_text import decode_utf8
from txnsieve.operators.copies import deduplicate_keep_first
from txnsieve.operators.routing import decode_outgoing
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sinks.side_outputs import append_missing
from txnsieve.workspace import materialize

SINK_POSITION = ("sink_partition", "sink_offset")
WRITE_ORDER = ("written_at", *SINK_POSITION)


def decode_deliveries(messages: DataFrame, route: str, *fields: str) -> DataFrame:
    """Decode the messages of one output topic, adding their origin, the JSON `fields` and `is_readable`.

    The output topic's own columns become `sink_partition`, `sink_offset`, `written_at` and `kafka_value`.
    A message is readable if it contains the source partition, offset and Kafka timestamp.
    """
    deliveries = messages.select(
        lit(route).alias("route"),
        col("kafka_partition").alias("sink_partition"),
        col("kafka_offset").alias("sink_offset"),
        col("kafka_timestamp").alias("written_at"),
        "kafka_value",
        decode_utf8("kafka_value").alias("value"),
    )
    decoded = decode_outgoing(
        deliveries, *fields, *POSITION_COLUMNS, "kafka_timestamp"
    ).drop("value")
    is_readable = (
        isnotnull("kafka_partition")
        & isnotnull("kafka_offset")
        & isnotnull("kafka_timestamp")
    )
    return decoded.withColumn("is_readable", is_readable)


def extract_dlq_raw_json(dlq: DataFrame) -> DataFrame:
    """Return each DLQ message's `raw_json` keyed by sink partition and offset, to join back after processing."""
    return decode_deliveries(dlq, DLQ_ROUTE, "raw_json").select(
        *SINK_POSITION, "raw_json"
    )


def decode_output_topics(valid: DataFrame, dlq: DataFrame, *fields: str) -> DataFrame:
    """Apply `decode_deliveries` to the valid and dead-letter topics and union the results."""
    return decode_deliveries(valid, VALID_ROUTE, *fields).unionByName(
        decode_deliveries(dlq, DLQ_ROUTE, *fields)
    )


def quarantine_malformed(
    deliveries: DataFrame, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Append deliveries that are unreadable or missing a `required` field to `path`, and return the rest.

    The topic is parsed once for both outputs, and raw values are retained only for quarantined rows.
    """
    is_usable = reduce(and_, map(isnotnull, required), col("is_readable"))
    quarantine_columns = {
        "is_usable": is_usable,
        "kafka_value": when(~is_usable, col("kafka_value")),
    }
    validated = materialize(deliveries.withColumns(quarantine_columns))
    keys = ("route", *SINK_POSITION)
    append_missing(
        validated.filter("NOT is_usable").select(*keys, "written_at", "kafka_value"),
        path,
        keys,
    )
    return validated.filter("is_usable").drop(*quarantine_columns)


def deduplicate_by_origin(deliveries: DataFrame, *carry: str) -> DataFrame:
    """Keep the earliest readable delivery per origin, with per-topic delivery counts. Ties go to the valid topic."""
    readable = deliveries.filter("is_readable").withColumn(
        "is_letter", col("route") == DLQ_ROUTE
    )
    return deduplicate_keep_first(
        readable,
        POSITION_COLUMNS,
        ("written_at", "is_letter", *SINK_POSITION),
        ("route", *carry),
        valid_copies=count_if(~col("is_letter")),
        dlq_copies=count_if("is_letter"),
    )

"""Route, serialize and deserialize classified events for the valid and dead-letter topics."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from txnsieve.config import DLQ_ROUTE, DLQ_TOPIC, VALID_ROUTE, VALID_TOPIC
from txnsieve.functions.json_text import to_compact_json
from txnsieve.operators.decoding import with_json_fields
from txnsieve.schemas import SINK_FIELDS


def with_route(events: DataFrame) -> DataFrame:
    """Add `is_valid` and `route`. Neither is ever null, so every event is routed to exactly one topic."""
    is_valid = isnull("error_reason")
    return events.withColumns(
        {
            "is_valid": is_valid,
            "route": when(is_valid, VALID_ROUTE).otherwise(DLQ_ROUTE),
        }
    )


def topic_for_route(
    valid_topic: str = VALID_TOPIC, dlq_topic: str = DLQ_TOPIC
) -> Column:
    """Map an event's `route` to its destination `topic`."""
    return (
        when(col("route") == VALID_ROUTE, valid_topic)
        .otherwise(dlq_topic)
        .alias("topic")
    )


def with_outgoing_message(
    events: DataFrame, fields: Iterable[str] = SINK_FIELDS
) -> DataFrame:
    """Add the Kafka `key` and JSON `value`. Keying by `user_id` preserves per-user event order."""
    return events.withColumns({"key": col("user_id"), "value": to_compact_json(fields)})


def decode_outgoing(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse `fields` (all sink fields by default) from each outgoing `value` and add them as typed columns."""
    return with_json_fields(
        messages,
        col("value"),
        {name: SINK_FIELDS[name] for name in fields or SINK_FIELDS},
    )

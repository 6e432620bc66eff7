"""Explicit schemas for messages and stored tables. Schema inference is never used."""

from collections.abc import Mapping

# Partition and offset uniquely identify a message within a topic.
POSITION_COLUMNS = ("kafka_partition", "kafka_offset")

# A payment is identified by user and event time. Only one timestamp format parses, so equal event
# times imply equal timestamp strings, and the more compact of the two columns can serve as the key.
PAYMENT_KEYS = ("user_id", "event_time")

# JSON fields of an input message.
PAYLOAD_FIELDS = {
    "user_id": "string",
    "amount": "double",
    "timestamp": "string",
    "source": "string",
}

# JSON fields of a message on the valid and dead-letter topics, in serialization order.
SINK_FIELDS = {
    **PAYLOAD_FIELDS,
    "kafka_timestamp": "timestamp",
    "kafka_offset": "bigint",
    "kafka_partition": "int",
    "raw_json": "string",
    "event_time": "timestamp",
    "error_reason": "string",
    "is_valid": "boolean",
}

# Schema of an archived message from any topic.
MESSAGE_SCHEMA = "kafka_offset bigint, kafka_partition int, kafka_timestamp timestamp, kafka_key string, kafka_value binary"

# Schemas of the tables in a data directory.
TABLE_SCHEMAS = {
    "txn_messages": MESSAGE_SCHEMA,
    "valid_messages": MESSAGE_SCHEMA,
    "dlq_messages": MESSAGE_SCHEMA,
    "dlq_fixes": (
        "fix_id bigint, dlq_partition int, dlq_offset bigint, submitted_at timestamp, "
        "new_user_id string, new_amount double, new_timestamp string, new_source string, fix_note string"
    ),
    "consumer_commits": "consumer_group string, kafka_partition int, committed_offset bigint, committed_at timestamp",
    "txn_history": (
        "kafka_offset bigint, kafka_partition int, kafka_timestamp timestamp, "
        "user_id string, amount double, event_time timestamp, source string"
    ),
    "amount_reviews": (
        "review_id bigint, kafka_partition int, kafka_offset bigint, is_anomaly boolean, reviewed_at timestamp"
    ),
    "validation_rules": (
        "rule_id bigint, rule_set string, priority int, error_code string, field_name string, "
        "check_kind string, min_value double, max_value double, allowed_values array<string>"
    ),
    "payload_schemas": "schema_version bigint, field_name string, json_type string, is_required boolean",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

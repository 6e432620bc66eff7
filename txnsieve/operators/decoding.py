"""Decode message bytes into typed columns. Malformed input never drops a row or fails a task."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, isnotnull, when

from txnsieve.functions.json_text import mark_strings, json_field_types, decode_utf8
from txnsieve.functions.times import parse_event_time, parse_iso_timestamp
from txnsieve.operators.evaluation import (
    with_columns_evaluated_once,
    with_struct_fields,
)
from txnsieve.schemas import PAYLOAD_FIELDS, to_ddl

_CORRUPT_RECORD_COLUMN = "_fault"

# Matches a value from `mark_strings` that is a number (quoted if it overflowed) or a NaN or Infinity string.
_MARKED_DOUBLE_PATTERN = r'\A(-?\d|"| (NaN|-?Infinity)\z)'


def _parse(json_col: Column, fields: Mapping[str, str]) -> Column:
    return from_json(
        json_col,
        to_ddl({**fields, _CORRUPT_RECORD_COLUMN: "string"}),
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def with_json_fields(
    df: DataFrame, json_col: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Add the top-level fields of the JSON object in `json_col` as columns of the given types.

    A missing or mistyped field becomes null without affecting the others, duplicate keys take the last
    value, and all fields are null unless the text is a well-formed object. Spark's parser is more
    lenient with corrupt records (it may keep an earlier value) and with spellings of infinity, so those
    few rows are parsed again with every field as a string.
    """
    parse_types = {
        name: "string" if dtype == "timestamp" else dtype
        for name, dtype in fields.items()
    }
    needs_reparse = isnotnull(_CORRUPT_RECORD_COLUMN) & reduce(
        or_, map(isnotnull, fields)
    )
    for name in (name for name, dtype in fields.items() if dtype == "double"):
        needs_reparse |= F.abs(name) == float("inf")
    reparsed = when(
        needs_reparse, _parse(mark_strings(json_col), dict.fromkeys(fields, "string"))
    )
    parsed = with_columns_evaluated_once(
        with_struct_fields(df, _parse(json_col, parse_types)), _texts=reparsed
    )

    string_values = col("_texts")
    is_trusted = string_values.isNull()
    is_well_formed = string_values[_CORRUPT_RECORD_COLUMN].isNull()

    def validate_field(name: str) -> Column:
        is_valid = is_well_formed
        if parse_types[name] == "double":
            is_valid &= string_values[name].rlike(_MARKED_DOUBLE_PATTERN)
        elif parse_types[name] != "string":
            is_valid &= string_values[name] == col(name).cast("string")
        value = (
            parse_iso_timestamp(col(name)) if fields[name] == "timestamp" else col(name)
        )
        return when(is_trusted | is_valid, value).alias(name)

    return parsed.select(*df.columns, *map(validate_field, fields))


def with_event_time(payments: DataFrame) -> DataFrame:
    """Parse the `timestamp` string into `event_time`."""
    return with_columns_evaluated_once(
        payments.drop("event_time"), event_time=parse_event_time(col("timestamp"))
    )


def decode_payloads(df: DataFrame) -> DataFrame:
    """Parse `raw_json` and add the four payload fields and `event_time`."""
    return with_event_time(with_json_fields(df, col("raw_json"), PAYLOAD_FIELDS))


def decode(messages: DataFrame) -> DataFrame:
    """Add `raw_json`, the four payload fields and `event_time` to Kafka messages."""
    return decode_payloads(messages.withColumn("raw_json", decode_utf8("kafka_value")))


def with_payload_schema(messages: DataFrame) -> DataFrame:
    """Add `shape` with each payload's field names and JSON types, or null if the payload is not a JSON object."""
    return with_columns_evaluated_once(
        messages, shape=json_field_types(decode_utf8("kafka_value"))
    )

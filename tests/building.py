"""Builders for small test tables and messages."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnsieve.schemas import MESSAGE_SCHEMA

# Aligned to a ten-second boundary. A message arriving at this time belongs to the batch ten seconds later.
BASE_TIME = datetime(2026, 3, 2, 12, tzinfo=UTC)
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def time_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def payload(made_at: int = 0, **changes: object) -> str:
    """Build JSON for a valid payment `made_at` seconds after `BASE_TIME`. `changes` overrides fields; `ABSENT` omits them."""
    fields = {
        "user_id": "ann",
        "amount": 500,
        "timestamp": format_timestamp(time_at(made_at)),
        "source": "web",
        **changes,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def topic(
    spark: SparkSession,
    values: Iterable[str | bytes | None],
    arrivals: Sequence[float] = (),
) -> DataFrame:
    """Build one Kafka partition of messages from offset 0. `arrivals` are seconds after `BASE_TIME` (default 0)."""
    encoded = [value.encode() if isinstance(value, str) else value for value in values]
    arrival_seconds = arrivals or [0] * len(encoded)
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [
            (offset, 0, time_at(arrival_seconds[offset]), None, value)
            for offset, value in enumerate(encoded)
        ],
    )


def collect_by_offset(df: DataFrame, column: str) -> list:
    return df.orderBy("kafka_offset").select(column).toArrow()[column].to_pylist()

"""Decode dead-letter queue (DLQ) messages and apply operator-submitted fixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from txnsieve.config import DLQ_ROUTE
from txnsieve.functions.labels import dlq_reason_label
from txnsieve.operators.copies import deduplicate_keep_first
from txnsieve.operators.deliveries import SINK_POSITION, WRITE_ORDER, decode_deliveries
from txnsieve.schemas import PAYLOAD_FIELDS, POSITION_COLUMNS

FIX_ORDER = ("submitted_at", "fix_id")
FIX_VALUE_COLUMNS = tuple(f"new_{field}" for field in PAYLOAD_FIELDS)


def dead_letters(dlq: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate readable DLQ messages by origin, returning the first delivery's `fields` and `copy_count`."""
    deliveries = decode_deliveries(dlq, DLQ_ROUTE, *fields).filter("is_readable")
    return deduplicate_keep_first(
        deliveries, POSITION_COLUMNS, WRITE_ORDER, fields, copy_count=count("*")
    )


def deduplicate_fixes(fixes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct fixes keyed by sink position. The long free-text note is read only if in `extra_columns`."""
    sink_position = [
        col("dlq_partition").alias("sink_partition"),
        col("dlq_offset").alias("sink_offset"),
    ]
    return fixes.select(
        *sink_position, *FIX_ORDER, *FIX_VALUE_COLUMNS, *extra_columns
    ).distinct()


def apply_fixes(deliveries: DataFrame, fixes: DataFrame, *carry: str) -> DataFrame:
    """Return one row per dead-lettered message, with each payload field replaced by the latest fix that sets it.

    `deliveries` must be readable and include the payload fields and `error_reason`. A fix may reference
    any delivery of a message. Adds `old_reason`, `fix_count` and `first_fixed_at`. Fixes are aggregated
    per delivery first, so the join is one-to-one however many fixes reference the same message.
    """

    def with_fix_order(value_col: str) -> Column:
        return when(
            isnotnull(value_col), struct(*FIX_ORDER, col(value_col).alias("value"))
        )

    fixes_by_delivery = deduplicate_fixes(fixes).groupBy(*SINK_POSITION)
    patches = fixes_by_delivery.agg(
        count("*").alias("fix_count"),
        F.min("submitted_at").alias("first_fixed_at"),
        *[F.max(with_fix_order(name)).alias(name) for name in FIX_VALUE_COLUMNS],
    )
    messages = deduplicate_keep_first(
        deliveries.join(patches, list(SINK_POSITION), "left"),
        POSITION_COLUMNS,
        WRITE_ORDER,
        (
            *PAYLOAD_FIELDS,
            "error_reason",
            *[name for name in carry if name not in WRITE_ORDER],
        ),
        fix_count=F.sum(zeroifnull("fix_count")),
        first_fixed_at=F.min("first_fixed_at"),
        **{name: F.max(name) for name in FIX_VALUE_COLUMNS},
    )
    patched = [
        coalesce(f"new_{field}.value", field).alias(field) for field in PAYLOAD_FIELDS
    ]
    old_reason = dlq_reason_label().alias("old_reason")
    return messages.select(
        *POSITION_COLUMNS,
        *patched,
        old_reason,
        "written_at",
        "fix_count",
        "first_fixed_at",
        *carry,
    )

"""Validation rules for decoded payments."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, trim, when

from txnsieve import config
from txnsieve.config import DEFAULT_POLICY, Policy
from txnsieve.functions.times import add_seconds


def is_blank(text: Column | str) -> Column:
    """Check whether `text` is null, empty or all spaces. Tabs and non-breaking spaces do not count as blank."""
    return coalesce(trim(text), lit("")) == ""


def amount_in_range(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check `amount` against the inclusive bounds. Spark sorts NaN above every number, so NaN is out of range."""
    return col("amount").between(policy.min_amount, policy.max_amount)


def is_late(reference_time: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether `event_time` lags `reference_time` by more than the allowed lateness. Never returns null."""
    return coalesce(
        col("event_time") < add_seconds(reference_time, -policy.lateness_seconds),
        lit(False),
    )


def field_checks(policy: Policy = DEFAULT_POLICY) -> list[tuple[str, Column]]:
    """Return (rejection code, failure condition) pairs in priority order. Each condition can be used independently."""
    missing_timestamp = is_blank("timestamp")
    invalid_source = when(isnull("source"), policy.require_source).otherwise(
        ~col("source").isin(*policy.sources)
    )
    return [
        (config.MISSING_USER_ID, is_blank("user_id")),
        (config.MISSING_AMOUNT, isnull("amount")),
        (config.MISSING_TIMESTAMP, missing_timestamp),
        (config.INVALID_TIMESTAMP_FORMAT, isnull("event_time") & ~missing_timestamp),
        (config.INVALID_AMOUNT_RANGE, ~amount_in_range(policy)),
        (config.INVALID_SOURCE, invalid_source),
    ]


def first_match(cases: Sequence[tuple[Column | str, Column]]) -> Column:
    """Return the result of the first (result, condition) pair whose condition is true, or null if none match."""
    return coalesce(*[when(condition, result) for result, condition in cases])


def field_error(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the rejection code of the first failed field check, or null if all checks pass."""
    return first_match(field_checks(policy))

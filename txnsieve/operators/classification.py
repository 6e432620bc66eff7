"""Message classification: field validation first, then late-event checks, then duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from txnsieve.config import (
    DEFAULT_POLICY,
    DUPLICATE_EVENT,
    LATE_EVENT,
    REJECTION_CODES,
    Policy,
)
from txnsieve.functions.checks import field_error, is_late
from txnsieve.functions.times import next_trigger, seconds_between
from txnsieve.operators.copies import deduplicate_keep_first, flag_duplicates
from txnsieve.operators.decoding import decode
from txnsieve.operators.routing import with_route
from txnsieve.schemas import PAYMENT_KEYS, POSITION_COLUMNS

# Sort columns that define the logical processing order of messages.
PROCESSING_ORDER = ("batch_time", *POSITION_COLUMNS)

# The minimum columns that duplicate detection needs from a screened event.
VALIDATION_RESULT_COLUMNS = (*PROCESSING_ORDER, *PAYMENT_KEYS, "error_reason")


def with_arrival_batch_time(
    messages: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add `batch_time` as the next trigger after a message's arrival, which makes reprocessing deterministic."""
    return messages.withColumn(
        "batch_time", next_trigger("kafka_timestamp", policy.batch_seconds)
    )


def with_wall_clock(messages: DataFrame) -> DataFrame:
    """Add `batch_time` as the current time. In a stream, it is fixed per micro-batch and preserved on replay."""
    return messages.withColumn("batch_time", current_timestamp())


def reject_where(events: DataFrame, condition: Column, error_code: str) -> DataFrame:
    """Set `error_reason` to `error_code` for events that match `condition` and are not already rejected."""
    return events.withColumn(
        "error_reason", coalesce("error_reason", when(condition, error_code))
    )


def validate_payments(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply all row-level validation rules to decoded payments.

    Adds `field_error`, `delay_seconds`, `is_late` and `error_reason`. If there is no `batch_time`
    column, it is derived from the arrival time.
    """
    with_batch_time = (
        payments
        if "batch_time" in payments.columns
        else with_arrival_batch_time(payments, policy)
    )
    validated = with_batch_time.withColumns(
        {
            "field_error": field_error(policy),
            "delay_seconds": seconds_between("event_time", "batch_time"),
            "is_late": is_late("batch_time", policy),
        }
    )
    return validated.withColumn(
        "error_reason", coalesce("field_error", when(col("is_late"), LATE_EVENT))
    )


def screen(messages: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Decode Kafka messages and apply `validate_payments`. Needs no shuffle and supports batch and streaming input."""
    return validate_payments(decode(messages), policy)


def _dedup_keys(policy: Policy) -> tuple[str, ...]:
    return (
        PAYMENT_KEYS
        if policy.duplicates_across_batches
        else ("batch_time", *PAYMENT_KEYS)
    )


def reject_duplicates(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Mark all but the first screened event of each payment as duplicates, preserving existing error codes."""
    # Messages with a null payment key are already rejected and affect no other rows, so salt them to avoid skew.
    null_key_salt = when(
        isnull("user_id") | isnull("event_time"), F.hash(*POSITION_COLUMNS)
    )
    keys = [
        *_dedup_keys(policy),
        null_key_salt,
        *([] if policy.rejected_copies_block else [isnull("error_reason")]),
    ]
    flagged = flag_duplicates(events, keys, PROCESSING_ORDER)
    return reject_where(flagged, col("is_repeat"), DUPLICATE_EVENT).drop("is_repeat")


def classify(messages: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return every message with its decoded fields, final `error_reason`, `is_valid` and `route`."""
    return with_route(reject_duplicates(screen(messages, policy), policy))


def aggregate_duplicate_groups(
    events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    carry: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Aggregate screened events to one row per duplicate group, with its first message and any `aggregates`.

    Only the first message in a group can be valid; `is_valid` indicates whether it is. Jobs that need
    only counts or valid events can get them in a single shuffle with partial aggregation.
    """
    keys = _dedup_keys(policy)
    if not policy.rejected_copies_block:
        events, keys = events.withColumn("_is_clean", isnull("error_reason")), (
            *keys,
            "_is_clean",
        )
    order = [name for name in PROCESSING_ORDER if name not in keys]
    groups = deduplicate_keep_first(
        events, keys, order, ["error_reason", *carry], **aggregates
    )
    return groups.drop("_is_clean").withColumn("is_valid", isnull("error_reason"))


def aggregate_validation_results(
    events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    carry: Sequence[str] = (),
    **sum_columns: Column,
) -> DataFrame:
    """Count `messages` and sum `sum_columns` per duplicate group and final `error_reason`.

    Gives reports all validation results in a single shuffle with partial aggregation. `carry` columns
    come from the first message in each group.
    """
    metrics = {"messages": lit(1), **sum_columns}
    # Count messages without an error code as duplicates for now; each group's valid message is subtracted below.
    provisional_reason = coalesce("error_reason", lit(DUPLICATE_EVENT))
    sums = {
        f"{code}_{name}": zeroifnull(F.sum(when(provisional_reason == code, col(name))))
        for code in REJECTION_CODES
        for name in metrics
    }
    groups = aggregate_duplicate_groups(
        events.withColumns(metrics), policy, [*carry, *metrics], **sums
    )

    def build_totals(code: str | None) -> Column:
        def total(name: str) -> Column:
            valid_total = when(col("is_valid"), col(name)).otherwise(0)
            if code is None:
                return valid_total
            return col(f"{code}_{name}") - (
                valid_total if code == DUPLICATE_EVENT else 0
            )

        return struct(
            lit(code).cast("string").alias("error_reason"),
            *[total(name).alias(name) for name in metrics],
        )

    totals_by_reason = inline(array(*map(build_totals, (None, *REJECTION_CODES))))
    return groups.select(*_dedup_keys(policy), *carry, totals_by_reason).filter(
        "messages > 0"
    )


def accepted_events(
    events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    carry: Sequence[str] = ("amount",),
) -> DataFrame:
    """Deduplicate screened events and return the valid ones with batch time, position, payment keys and `carry`."""
    groups = aggregate_duplicate_groups(
        events.filter(isnotnull("event_time")), policy, carry
    )
    return groups.filter("is_valid").drop("is_valid", "error_reason")

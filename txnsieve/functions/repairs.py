"""Normalization of payload values that are valid but incorrectly formatted."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    translate,
    trim,
    unix_seconds,
    when,
)

from txnsieve.functions.times import (
    DATETIME_PATTERN,
    HOUR,
    MINUTE,
    format_event_time,
    parse_event_time,
)

_ISO_TIMESTAMP_PATTERN = (
    rf"\A({DATETIME_PATTERN})(?:\.\d+)?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))\z"
)

# Alternative client formats (dd-MM-yyyy and yyyy/MM/dd), mapped to their ISO 8601 replacements.
_TIMESTAMP_FORMAT_REWRITES = {
    r"\A(\d\d)-(\d\d)-(\d{4}) (\d\d:\d\d:\d\d)\z": "$3-$2-$1T$4Z",
    r"\A(\d{4})/(\d\d)/(\d\d) (\d\d:\d\d:\d\d)\z": "$1-$2-$3T$4Z",
}


def repair_timestamp(text: Column) -> Column:
    """Normalize a valid timestamp in a supported format to the payload format; leave other values unchanged.

    Supports the two formats above, 10-digit epoch seconds, and ISO 8601 with fractional seconds
    (truncated) or a zone offset (converted to UTC). Leading and trailing spaces are ignored.
    """
    trimmed = iso = trim(text)
    for pattern, replacement in _TIMESTAMP_FORMAT_REWRITES.items():
        iso = regexp_replace(iso, pattern, replacement)
    local_time, sign, hours, minutes = (
        regexp_extract(iso, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3, 4)
    )
    offset_seconds = coalesce(
        hours.try_cast("int") * HOUR + minutes.try_cast("int") * MINUTE, lit(0)
    )
    local_seconds = unix_seconds(parse_event_time(concat(local_time, lit("Z"))))
    epoch_seconds = (
        when(trimmed.rlike(r"\A\d{10}\z"), trimmed.try_cast("bigint"))
        .when(sign == "-", local_seconds + offset_seconds)
        .otherwise(local_seconds - offset_seconds)
    )
    needs_repair = parse_event_time(text).isNull()
    return coalesce(
        when(needs_repair, format_event_time(timestamp_seconds(epoch_seconds))), text
    )


def repair_amount(amount: Column, raw_json: Column) -> Column:
    """Fill a null amount from the raw payload if it was sent as a quoted unsigned decimal."""
    raw_amount = from_json(raw_json, "amount string")["amount"]
    return coalesce(
        amount, regexp_extract(raw_amount, r"\A\d+(\.\d+)?\z", 0).try_cast("double")
    )


def repair_source(source: Column, allowed_sources: Sequence[str]) -> Column:
    """Trim and lowercase `source` (ASCII only) if the result is an allowed source; otherwise leave it unchanged."""
    normalized = translate(trim(source), string.ascii_uppercase, string.ascii_lowercase)
    return when(normalized.isin(*allowed_sources), normalized).otherwise(source)

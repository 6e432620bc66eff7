"""UTC timestamp arithmetic, parsing and formatting.

Spark's calendar functions depend on the session time zone. These helpers use epoch seconds instead,
so results are consistent across clusters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Regex for yyyy-MM-ddTHH:mm:ss.
DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the Unix epoch and `timestamp`."""
    return floor_div(unix_seconds(timestamp), seconds)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round `timestamp` down to a multiple of `seconds`."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def next_trigger(timestamp: Column | str, seconds: int) -> Column:
    """Return the first multiple of `seconds` strictly after `timestamp`."""
    return timestamp_seconds((period_number(timestamp, seconds) + 1) * seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to `timestamp`, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in epoch seconds, negative if `end` precedes `start`."""
    return unix_seconds(end) - unix_seconds(start)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def format_utc(timestamp: Column | str) -> Column:
    """Format `timestamp` as yyyy-MM-dd HH:mm:ss in UTC."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_event_time(timestamp: Column | str) -> Column:
    """Format `timestamp` as yyyy-MM-ddTHH:mm:ssZ, the only format accepted in payloads."""
    return concat(translate(format_utc(timestamp), " ", "T"), lit("Z"))


def parse_event_time(text: Column) -> Column:
    """Parse a strict yyyy-MM-ddTHH:mm:ssZ timestamp; return null for other formats and invalid dates or times."""
    return when(text.rlike(rf"\A{DATETIME_PATTERN}Z\z"), text.try_cast("timestamp"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 with an explicit zone and optional fractional seconds; return null for anything else."""
    return when(
        text.rlike(rf"\A{DATETIME_PATTERN}(\.\d+)?(Z|[+-]\d\d:\d\d)\z"),
        text.try_cast("timestamp"),
    )

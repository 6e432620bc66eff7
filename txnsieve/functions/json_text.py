"""JSON parsing and serialization for message payloads."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    lit,
    make_valid_utf8,
    map_entries,
    regexp_replace,
    replace,
    reverse,
    size,
    split_part,
    struct,
    to_json,
    transform,
    when,
)

_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}
_STRICT_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(
        (col(value) if isinstance(value, str) else value).cast("string")
    )


def mark_strings(json: Column | str) -> Column:
    """Prefix the value of every JSON string field with a space.

    When parsed as strings, `5` and `"5"` are indistinguishable; after marking they become `5` and ` 5`.
    Marking does not affect field names or whether the JSON is well-formed.
    """
    return regexp_replace(json, r':\s*+"', "$0 ")


def _infer_json_type(marked_value: Column) -> Column:
    return (
        when(marked_value.startswith(" "), "string")
        .when(marked_value.isNull(), "null")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_field_types(json: Column | str) -> Column:
    """Return (field_name, json_type) for each top-level field in order, or null if `json` is not an object."""

    def to_field_type(entry: Column) -> Column:
        return struct(
            entry["key"].alias("field_name"),
            _infer_json_type(entry["value"]).alias("json_type"),
        )

    field_map = from_json(
        mark_strings(json), "map<string,string>", _STRICT_READ_OPTIONS
    )
    return transform(map_entries(field_map), to_field_type)


def deduplicate_fields(fields: Column) -> Column:
    """Deduplicate an array of fields by `field_name`, keeping the last occurrence."""
    names = array_distinct(fields["field_name"])
    reversed_fields = reverse(fields)
    deduped = transform(
        names,
        lambda name: reversed_fields[
            array_position(reversed_fields["field_name"], name) - 1
        ],
    )
    return when(size(names) == size(fields), fields).otherwise(deduped)


def _format_shortest_scientific(number: Column) -> Column:
    candidates = [format_string(f"%.{decimals}E", number) for decimals in (14, 15)]
    # Doubles are twice as far apart above a power of two, so rounding up may round-trip when round-to-nearest does not.
    mantissa, exponent = (
        split_part(candidates[-1], lit("E"), lit(part)) for part in (1, 2)
    )
    increment = when(number < 0, Decimal("-1E-15")).otherwise(Decimal("1E-15"))
    candidates.append(
        concat(
            (mantissa.try_cast("decimal(16,15)") + increment).cast("string"),
            lit("E"),
            exponent,
        )
    )
    lossless_candidates = [
        when(candidate.cast("double") == number, candidate) for candidate in candidates
    ]
    return regexp_replace(
        coalesce(*lossless_candidates, number.cast("string")),
        r"(\.\d+?)0*E\+?(-?)0*",
        "$1E$2",
    )


def to_compact_json(columns: Iterable[str]) -> Column:
    """Serialize `columns` as compact JSON, omitting nulls and writing UTC timestamps with millisecond precision.

    `columns` must include `amount`.
    """
    json = to_json(struct(*columns), _WRITE_OPTIONS)
    amount, key = col("amount"), lit('"amount":')
    # Before Java 19, some very large or small doubles are printed with extra digits: 2e23 as 1.9999999999999998E23.
    normalized = replace(
        json,
        concat(key, amount.cast("string")),
        concat(key, _format_shortest_scientific(amount)),
    )
    return when(
        ~F.abs(amount).between(1e-3, 1e15) & (amount != 0), normalized
    ).otherwise(json)

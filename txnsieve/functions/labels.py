"""Display formatting for group labels and report cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    floor,
    format_number,
    greatest,
    isnan,
    least,
    lit,
    log2,
    ltrim,
    nullif,
    reverse,
    rint,
    sequence,
    substring,
    to_char,
    transform,
    when,
    zip_with,
)

from txnsieve.functions.times import floor_div


def source_label() -> Column:
    """Return the source, or "none" if it is null."""
    return coalesce("source", lit("none")).alias("source_label")


def outcome_label(reason: Column | str = "error_reason") -> Column:
    """Return the rejection code, or "VALID" if it is null."""
    return coalesce(reason, lit("VALID"))


def dlq_reason_label() -> Column:
    """Return a dead letter's rejection reason, or "UNKNOWN" if it is null."""
    return coalesce("error_reason", lit("UNKNOWN"))


def format_text_cell(text: Column | str, width: int, placeholder: str) -> Column:
    """Truncate `text` to `width` characters, using `placeholder` for null or empty values."""
    return coalesce(nullif(substring(text, 1, width), lit("")), lit(placeholder))


def _format_exact_digits(magnitude: Column) -> Column:
    """Format the exact value of a large finite double, which Java would pad with zeros after the 17th digit.

    The value is decomposed into a 64-bit integer times a power of two, then expanded by long
    multiplication in 12-digit limbs, least significant first.
    """
    base = 10**12
    bits_per_step = 12
    zero_limb = array(lit(0).cast("bigint"))
    exponent = greatest(floor(log2(magnitude)) - 60, lit(0))
    mantissa = (magnitude / F.pow(2.0, exponent)).cast("bigint")

    def multiply(limbs: Column, bits_shifted: Column) -> Column:
        factor = F.pow(2.0, least(exponent - bits_shifted, lit(bits_per_step))).cast(
            "bigint"
        )
        padded = concat(limbs, zero_limb)
        shifted = concat(zero_limb, limbs)
        return zip_with(
            padded,
            shifted,
            lambda limb, prev: limb * factor % base + floor_div(prev * factor, base),
        )

    steps = sequence(lit(0), exponent, lit(bits_per_step))
    limbs = aggregate(
        steps, array(mantissa % base, floor_div(mantissa, base)), multiply
    )
    formatted_limbs = transform(
        reverse(limbs), lambda limb: to_char(limb, lit("000,000,000,000"))
    )
    return ltrim(array_join(formatted_limbs, ","), lit("0,"))


def format_amount_cell(amount: Column) -> Column:
    """Format `amount` as an integer with thousands separators, rounding half to even and preserving the sign."""
    magnitude = F.abs(amount)
    sign = when(amount < 0, "-").otherwise("")
    return (
        when(amount.isNull(), "NULL")
        .when(magnitude < 2.0**53, format_number(rint(amount), 0))
        .when(isnan(amount), "nan")
        .otherwise(
            concat(
                sign,
                when(magnitude == float("inf"), "inf").otherwise(
                    _format_exact_digits(magnitude)
                ),
            )
        )
    )

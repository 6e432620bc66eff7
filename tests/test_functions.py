"""Test column expressions against plain Python results. The malformed values are synthetic."""

import json
import math
import sys
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

from pyspark.sql.functions import col, lit, struct

from tests.building import make_df
from txnsieve.config import DEFAULT_POLICY
from txnsieve.functions.json_text import to_compact_json
from txnsieve.functions.labels import format_amount_cell, format_text_cell
from txnsieve.functions.repairs import repair_amount, repair_source, repair_timestamp
from txnsieve.functions.times import (
    format_event_time,
    floor_time,
    next_trigger,
    utc_date,
)


def evaluate(spark, column_ddl, values, expression):
    """Load `values` into the column defined by `column_ddl` and evaluate `expression` for each, in input order."""
    df = make_df(spark, f"number int, {column_ddl}", enumerate(values))
    return df.orderBy("number").select(expression).toArrow().column(0).to_pylist()


def test_format_amount_cell_matches_python_formatting(spark):
    rng = Random(1)
    amounts = [
        0.0,
        -0.0,
        -0.25,
        0.5,
        1.5,
        2.5,
        999.5,
        1_250_000.0,
        math.nan,
        math.inf,
        -math.inf,
    ]
    amounts += [2.0**53, 2.0**61, 2.0**63, -(2.0**64), 2e23, 1e24, sys.float_info.max]
    amounts += [rng.uniform(-10, 10) * 10.0**exponent for exponent in range(0, 307, 3)]
    cells = evaluate(
        spark, "amount double", [*amounts, None], format_amount_cell(col("amount"))
    )
    assert cells == [*(f"{amount:,.0f}" for amount in amounts), "NULL"]


def test_format_text_cell_truncates_by_code_point_and_preserves_spaces(spark):
    cells = evaluate(
        spark,
        "text string",
        [None, "", " ", "\U0001f600" * 4],
        format_text_cell("text", 3, "-"),
    )
    assert cells == ["-", "-", " ", "\U0001f600" * 3]


def test_amounts_serialize_with_fewest_digits_that_round_trip(spark):
    rng = Random(2)
    amounts = [4200.0, 5e-4, 1e7, 2e23, 1e23, 0.1 + 0.2]
    amounts += [
        float(f"{rng.randrange(1, 10**digits)}e{exponent}")
        for digits in (2, 17)
        for exponent in range(-20, 40)
    ]
    amounts += [
        sign * 2.0**exponent for sign in (1, -1) for exponent in range(-80, -9)
    ] + [0.0]
    values = evaluate(spark, "amount double", amounts, to_compact_json(["amount"]))
    assert values[:4] == [
        '{"amount":4200.0}',
        '{"amount":5.0E-4}',
        '{"amount":1.0E7}',
        '{"amount":2.0E23}',
    ]
    assert values[amounts.index(2.0**-44)] == '{"amount":5.684341886080802E-14}'
    for amount, value in zip(amounts, values, strict=True):
        actual = json.loads(value, parse_float=Decimal)["amount"]
        shortest = Decimal(repr(amount))
        assert float(actual) == amount
        assert len(actual.normalize().as_tuple().digits) == len(
            shortest.normalize().as_tuple().digits
        ), value


def test_time_functions_use_utc_and_floor_pre_epoch_timestamps(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 55, 500_000, tzinfo=UTC)
    time_struct = struct(
        floor_time("at", 60),
        next_trigger("at", 10),
        utc_date("at"),
        format_event_time("at"),
    )
    (actual,) = evaluate(spark, "at timestamp", [timestamp], time_struct)
    assert list(actual.values()) == [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
        date(1969, 12, 31),
        "1969-12-31T23:59:55Z",
    ]


def test_repair_timestamp_normalizes_only_supported_formats(spark):
    repairable = [
        *(
            "02-03-2026 12:00:00",
            "2026/03/02 12:00:00",
            "1772452800",
            " 2026-03-02T12:00:00Z ",
        ),
        *(
            "2026-03-02T12:00:00.999Z",
            "2026-03-02T19:00:00+07:00",
            "2026-03-02T08:30:00.5-03:30",
        ),
    ]
    unrepairable = [
        None,
        "",
        "soon",
        "31-02-2026 12:00:00",
        "177245280",
        "2026-03-02 12:00:00",
        "\t2026-03-02T12:00:00Z",
    ]
    repaired = evaluate(
        spark, "text string", repairable + unrepairable, repair_timestamp(col("text"))
    )
    assert repaired == ["2026-03-02T12:00:00Z"] * len(repairable) + unrepairable


def test_repair_amount_parses_only_unsigned_decimal_strings(spark):
    payloads = [
        json.dumps({"amount": text})
        for text in ("12", "012.50", "-1", "1e3", " 1", "1.", "1,000", "\u0661")
    ]
    repaired = evaluate(
        spark, "raw string", payloads, repair_amount(lit(None), col("raw"))
    )
    assert repaired == [12.0, 12.5] + [None] * 6


def test_repair_source_normalizes_only_known_sources(spark):
    repair_expr = repair_source(col("source"), DEFAULT_POLICY.sources)
    unrepairable = ["Kiosk", "\tweb", None]
    assert evaluate(spark, "source string", [" POS ", *unrepairable], repair_expr) == [
        "pos",
        *unrepairable,
    ]

"""Tests for decoding message bytes into typed columns. The malformed payloads are synthetic."""

import json
import math
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, map_from_entries

from tests.building import collect_by_offset, payload, topic
from tests.comparing import to_sorted_tuples
from txnsieve.functions.json_text import deduplicate_fields
from txnsieve.operators.decoding import decode, with_payload_schema
from txnsieve.schemas import PAYLOAD_FIELDS

NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    "words",
    "[]",
    f"[{payload()}]",
    json.dumps(payload()),
]


def with_field_types(messages: DataFrame) -> DataFrame:
    return with_payload_schema(messages).withColumn(
        "member_types", map_from_entries(deduplicate_fields(col("shape")))
    )


def test_non_object_payloads_decode_to_nulls_without_dropping_rows(spark):
    decoded = decode(topic(spark, NON_OBJECT_PAYLOADS))
    assert to_sorted_tuples(decoded, *PAYLOAD_FIELDS, "event_time") == [
        (None,) * 5
    ] * len(NON_OBJECT_PAYLOADS)
    assert collect_by_offset(decoded, "raw_json") == NON_OBJECT_PAYLOADS


def test_truncated_payloads_decode_to_nulls(spark):
    full_payload = payload(tags=["a", {"b": 1}])
    decoded = decode(
        topic(spark, [full_payload[:length] for length in range(len(full_payload))])
    )
    assert set(to_sorted_tuples(decoded, *PAYLOAD_FIELDS)) == {(None,) * 4}


def test_payloads_exceeding_parser_limits_decode_to_nulls_and_preserve_raw_json(spark):
    def append_field(field: str) -> str:
        return f"{payload()[:-1]}, {field}}}"

    def make_large_payloads(digits: int, depth: int, name_length: int) -> list[str]:
        fields = [
            f'"amount": {"1" * digits}',
            f'"tags": {"[" * depth}{"]" * depth}',
            f'"{"n" * name_length}": 1',
        ]
        return [*map(append_field, fields)]

    within_limits = make_large_payloads(900, 900, 40_000)
    over_limits = make_large_payloads(1_200, 1_200, 60_000)
    decoded = decode(
        topic(spark, [*within_limits, *over_limits, append_field('"user_id": 1e400')])
    )
    assert collect_by_offset(decoded, "user_id") == ["ann"] * 3 + [None] * 3 + [
        '"Infinity"'
    ]
    assert collect_by_offset(decoded, "raw_json")[3:6] == over_limits


def test_amount_accepts_only_numbers_nan_and_infinity_without_affecting_other_fields(
    spark,
):
    expected_amounts = {
        "12": 12.0,
        "-1.5e2": -150.0,
        "1e400": math.inf,
        '"Infinity"': math.inf,
        '"-Infinity"': -math.inf,
        **dict.fromkeys(
            [
                '"12.5"',
                '""',
                '"INF"',
                '"+Infinity"',
                '"nan"',
                "true",
                "null",
                "[1]",
                '{"value": 1}',
            ]
        ),
    }
    decoded = decode(
        topic(
            spark,
            [
                f'{{"amount": {text}, "user_id": "ann"}}'
                for text in [*expected_amounts, '"NaN"']
            ],
        )
    )
    *amounts, nan_amount = collect_by_offset(decoded, "amount")
    assert amounts == list(expected_amounts.values())
    assert math.isnan(nan_amount)
    assert set(collect_by_offset(decoded, "user_id")) == {"ann"}


def test_string_fields_preserve_strings_and_serialize_other_types_as_json(spark):
    users = [" Ann ", "zé", 5, True, {"id": [1, "x"]}]
    decoded = decode(
        topic(spark, [*(payload(user_id=user) for user in users), '{"User_ID": "ann"}'])
    )
    assert collect_by_offset(decoded, "user_id") == [
        " Ann ",
        "zé",
        "5",
        "true",
        '{"id":[1,"x"]}',
        None,
    ]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    decoded = decode(topic(spark, [b'{"user_id": "caf\xe9"}']))
    assert to_sorted_tuples(decoded, "raw_json", "user_id") == [
        ('{"user_id": "caf\ufffd"}', "caf\ufffd")
    ]


def test_event_time_requires_valid_timestamp_in_canonical_format(spark):
    invalid_timestamps = [
        *(
            "2026-02-29T10:00:00Z",
            "2026-03-02T24:00:00Z",
            "2026-03-02T23:59:60Z",
            "2026-13-02T10:00:00Z",
        ),
        *(
            "2026-03-02T10:00:00.5Z",
            "2026-03-02T10:00:00+00:00",
            "2026-03-02T9:00:00Z",
            "2026-03-02 10:00:00Z",
        ),
        *(
            " 2026-03-02T10:00:00Z",
            "2026-03-02T10:00:00Z\n",
            "2026-03-02t10:00:00z",
            "1772445600",
        ),
    ]
    decoded = decode(
        topic(
            spark,
            [
                payload(timestamp=text)
                for text in ["2028-02-29T23:59:59Z", *invalid_timestamps]
            ],
        )
    )
    assert collect_by_offset(decoded, "event_time") == [
        datetime(2028, 2, 29, 23, 59, 59, tzinfo=UTC)
    ] + [None] * len(invalid_timestamps)


_TEXTS = st.text(alphabet=' ":,\\{}[]1aé\n', max_size=6)
_SCALARS = st.none() | st.booleans() | st.integers(-(10**6), 10**6) | _TEXTS
_VALUES = (
    _SCALARS
    | st.lists(_SCALARS, max_size=2)
    | st.dictionaries(_TEXTS, _SCALARS, max_size=2)
)
_MEMBERS = st.lists(
    st.tuples(st.sampled_from(["user_id", "amount", "source"]) | _TEXTS, _VALUES),
    max_size=6,
)
_OBJECTS = _MEMBERS.map(
    lambda pairs: "{"
    + ", ".join(f"{json.dumps(k)} : {json.dumps(v)}" for k, v in pairs)
    + "}"
)
_JSON_TYPES = {
    str: "string",
    int: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(_OBJECTS, min_size=40, max_size=40))
def test_decoded_fields_match_python_json_parser(spark, texts):
    def as_text(value: object) -> str | None:
        is_null_or_string = value is None or isinstance(value, str)
        return (
            value
            if is_null_or_string
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    rows = (
        with_field_types(decode(topic(spark, texts))).orderBy("kafka_offset").collect()
    )
    for row, fields in zip(rows, map(json.loads, texts), strict=True):
        amount = fields.get("amount")
        assert row.amount == (amount if type(amount) is int else None), row.raw_json
        assert (row.user_id, row.source) == (
            as_text(fields.get("user_id")),
            as_text(fields.get("source")),
        )
        assert row.member_types == {
            name: _JSON_TYPES[type(value)] for name, value in fields.items()
        }, row.raw_json


@pytest.mark.parametrize("name", ["note:", "note: ", 'say":', '":"', "\\", ":"])
def test_field_names_can_contain_json_syntax_characters(spark, name):
    (row,) = with_field_types(
        topic(spark, [json.dumps({name: "5", "amount": 5})])
    ).collect()
    assert row.member_types == {name: "string", "amount": "number"}

"""Test error code assignment and the serialization of outgoing messages."""

import json
from dataclasses import replace

import pytest

from tests.building import ABSENT, collect_by_offset, payload, topic
from tests.comparing import assert_tables_equal, to_sorted_tuples
from txnsieve import (
    DEFAULT_POLICY,
    STRICT_POLICY,
    Policy,
    accepted_events,
    classify,
    screen,
    tumbling_totals,
)
from txnsieve.operators.routing import decode_outgoing, with_outgoing_message
from txnsieve.schemas import POSITION_COLUMNS, SINK_FIELDS


def get_error_reasons(spark, payloads, arrivals=(), policy=DEFAULT_POLICY):
    return collect_by_offset(
        classify(topic(spark, payloads, arrivals), policy), "error_reason"
    )


def test_field_validation_rules_and_boundary_values(spark):
    cases = [
        *[
            ({"user_id": user_id}, "MISSING_USER_ID")
            for user_id in (ABSENT, None, "", "  ")
        ],
        *[({"user_id": user_id}, None) for user_id in ("\t", "\N{NO-BREAK SPACE}", 5)],
        *[({"amount": amount}, "MISSING_AMOUNT") for amount in (ABSENT, None, "500")],
        *[
            ({"timestamp": timestamp}, "MISSING_TIMESTAMP")
            for timestamp in (ABSENT, None, "", " ")
        ],
        *[
            ({"timestamp": timestamp}, "INVALID_TIMESTAMP_FORMAT")
            for timestamp in ("02-03-2026 12:00:00", 1772452800)
        ],
        *[
            ({"amount": amount}, "INVALID_AMOUNT_RANGE")
            for amount in (-5, 0.99, 10_000_000.01, "NaN", "Infinity")
        ],
        *[({"amount": amount}, None) for amount in (1, 10_000_000)],
        *[
            ({"source": source}, "INVALID_SOURCE")
            for source in ("", "Mobile", " pos", "kiosk")
        ],
        *[({"source": source}, None) for source in (ABSENT, None, "mobile", "pos")],
    ]
    payloads = [
        payload(second, **overrides) for second, (overrides, _) in enumerate(cases)
    ]
    assert get_error_reasons(spark, payloads) == [code for _, code in cases]


def test_reports_highest_priority_error(spark):
    invalid_fields = {"user_id": "", "amount": -1, "source": "kiosk"}
    payloads = [
        payload(timestamp="", **invalid_fields),
        payload(timestamp="", amount=None),
        payload(timestamp="", amount=-1),
        payload(timestamp="soon", amount=-1),
        payload(-900, amount=-1, source="kiosk"),
        payload(-900, source="kiosk"),
        payload(-900),
    ]
    assert get_error_reasons(spark, payloads) == [
        *(
            "MISSING_USER_ID",
            "MISSING_AMOUNT",
            "MISSING_TIMESTAMP",
            "INVALID_TIMESTAMP_FORMAT",
        ),
        *("INVALID_AMOUNT_RANGE", "INVALID_SOURCE", "LATE_EVENT"),
    ]


def test_events_at_lateness_threshold_or_in_future_are_not_late(spark):
    assert get_error_reasons(spark, [payload(-170), payload(-171), payload(7_200)]) == [
        None,
        "LATE_EVENT",
        None,
    ]


def test_message_on_trigger_boundary_belongs_to_next_batch(spark):
    assert get_error_reasons(spark, [payload()] * 3, arrivals=[0, 9.999999, 10]) == [
        None,
        "DUPLICATE_EVENT",
        None,
    ]


def test_dedup_key_uses_user_and_event_time_but_not_amount_or_source(spark):
    payloads = [
        payload(),
        payload(amount=501, source="pos"),
        payload(user_id="Ann"),
        payload(1),
    ]
    assert get_error_reasons(spark, payloads) == [None, "DUPLICATE_EVENT", None, None]


def test_rejected_event_blocks_valid_duplicate_unless_disabled_by_policy(spark):
    payloads = [payload(amount=-1), payload()]
    lenient_policy = replace(DEFAULT_POLICY, rejected_copies_block=False)
    assert get_error_reasons(spark, payloads) == [
        "INVALID_AMOUNT_RANGE",
        "DUPLICATE_EVENT",
    ]
    assert get_error_reasons(spark, payloads, policy=lenient_policy) == [
        "INVALID_AMOUNT_RANGE",
        None,
    ]


def test_strict_policy_requires_source_and_deduplicates_across_batches(spark):
    payloads = [payload(source=None), payload(), payload()]
    assert get_error_reasons(spark, payloads, [0, 40, 20], STRICT_POLICY) == [
        "INVALID_SOURCE",
        "DUPLICATE_EVENT",
        None,
    ]


def test_policy_limits_are_configurable(spark):
    policy = Policy(
        min_amount=600, sources=("kiosk",), lateness_seconds=60, batch_seconds=60
    )
    valid_fields = {"amount": 600, "source": "kiosk"}
    payloads = [
        payload(1),
        payload(2, amount=600),
        payload(-1, **valid_fields),
        payload(**valid_fields),
        payload(**valid_fields),
    ]
    expected = [
        "INVALID_AMOUNT_RANGE",
        "INVALID_SOURCE",
        "LATE_EVENT",
        None,
        "DUPLICATE_EVENT",
    ]
    assert get_error_reasons(spark, payloads, [0, 0, 0, 0, 59], policy) == expected


@pytest.mark.parametrize(
    "limits",
    [
        {"min_amount": 2, "max_amount": 1},
        {"lateness_seconds": -1},
        {"batch_seconds": 0},
    ],
)
def test_policy_rejects_invalid_limits(limits):
    with pytest.raises(ValueError):
        Policy(**limits)


@pytest.mark.parametrize("across_batches", [False, True])
@pytest.mark.parametrize("rejected_block", [False, True])
def test_dropping_and_flagging_duplicates_accept_same_events(
    odd_messages, across_batches, rejected_block
):
    policy = Policy(
        duplicates_across_batches=across_batches, rejected_copies_block=rejected_block
    )
    deduplicated_df = accepted_events(screen(odd_messages, policy), policy)
    assert to_sorted_tuples(deduplicated_df, *POSITION_COLUMNS) == to_sorted_tuples(
        classify(odd_messages, policy).filter("is_valid"), *POSITION_COLUMNS
    )


def test_tumbling_windows_include_start_and_exclude_end(spark):
    events_df = screen(
        topic(spark, [payload(second, amount=second + 2) for second in (-1, 0, 59, 60)])
    )
    totals = to_sorted_tuples(
        tumbling_totals(events_df), "window_start", "trx_count", "total_amount"
    )
    assert [(start.minute, *metrics) for start, *metrics in totals] == [
        (59, 1, 1.0),
        (0, 2, 63.0),
        (1, 1, 62.0),
    ]


def test_outgoing_value_is_compact_ordered_json_without_nulls(spark):
    raw_json = payload(amount=12_500_000, source=None)
    (message,) = with_outgoing_message(
        classify(topic(spark, [raw_json], [0.120999]))
    ).collect()
    assert message.key == "ann"
    assert message.value == (
        '{"user_id":"ann","amount":1.25E7,"timestamp":"2026-03-02T12:00:00Z",'
        '"kafka_timestamp":"2026-03-02T12:00:00.120Z","kafka_offset":0,"kafka_partition":0,'
        f'"raw_json":{json.dumps(raw_json)},"event_time":"2026-03-02T12:00:00.000Z",'
        '"error_reason":"INVALID_AMOUNT_RANGE","is_valid":false}'
    )


def test_outgoing_value_round_trips(odd_messages):
    columns = [name for name in SINK_FIELDS if name != "kafka_timestamp"]
    outgoing_df = with_outgoing_message(classify(odd_messages))
    assert_tables_equal(
        decode_outgoing(outgoing_df.select("value")).select(*columns),
        outgoing_df.select(*columns),
    )

"""Small test cases with hand-computed results, independent of both the implementation and its reference SQL."""

import json
from datetime import datetime

import pytest

from tests.building import BASE_TIME, time_at, payload, format_timestamp
from tests.comparing import to_sorted_tuples
from tests.odd_tables import write_tables
from txnsieve.catalog import CATALOG


def make_output_payload(
    offset: int, user_id: str, arrived: int = 0, partition: int = 0, **overrides: object
) -> dict:
    """Build an output payload for a payment of 500 made at noon and received `arrived` seconds later."""
    payment = {
        "user_id": user_id,
        "amount": 500.0,
        "timestamp": format_timestamp(BASE_TIME),
        "source": "web",
    }
    kafka_metadata = {
        "kafka_timestamp": format_timestamp(time_at(arrived)),
        "kafka_offset": offset,
        "kafka_partition": partition,
    }
    return {
        **payment,
        **kafka_metadata,
        "event_time": format_timestamp(BASE_TIME),
        **overrides,
    }


def make_output_topic(*values: dict) -> list[tuple]:
    return [
        (offset, 0, time_at(600 + offset), None, json.dumps(value).encode())
        for offset, value in enumerate(values)
    ]


def make_input_topic(*messages: tuple[int, str]) -> list[tuple]:
    """Build the rows of a single-partition topic from (arrival in seconds after noon, value) pairs."""
    return [
        (offset, 0, time_at(arrived), None, value.encode())
        for offset, (arrived, value) in enumerate(messages)
    ]


def make_dlq_fix(
    fix_id: int, letter: int, amount: float | None = None, source: str | None = None
) -> tuple:
    """Build a fix for the DLQ message at offset `letter`, submitted `fix_id` hours after noon."""
    return fix_id, 0, letter, time_at(3_600 * fix_id), None, amount, None, source, None


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: CATALOG[name](spark, write_tables(tmp_path, tables))


def test_dlq_reprocess_applies_fixes_and_revalidates(run):
    dlq = make_output_topic(
        make_output_payload(10, "mended", amount=-1.0),
        make_output_payload(11, "half mended", amount=-1.0, source="fax"),
        make_output_payload(12, "late", arrived=180),
        make_output_payload(13, "just in time", arrived=179),
        make_output_payload(14, "paid already"),
        make_output_payload(15, "in both topics"),
        make_output_payload(17, "sent twice"),
        make_output_payload(16, "sent twice"),
        make_output_payload(10, "mended", amount=-1.0),
        {"note": "no origin"},
    )
    valid = make_output_topic(
        make_output_payload(2, "paid already"), make_output_payload(15, "someone else")
    )
    fixes = [
        make_dlq_fix(1, letter=0, amount=70.0),
        make_dlq_fix(2, letter=8, amount=80.0),
        make_dlq_fix(3, letter=1, amount=90.0),
    ]
    result_df = run(
        "dlq_reprocess", dlq_messages=dlq, valid_messages=valid, dlq_fixes=fixes
    )
    assert to_sorted_tuples(
        result_df, "kafka_offset", "amount", "new_reason", "is_recovered"
    ) == [
        (10, 80.0, None, True),
        (11, 90.0, "INVALID_SOURCE", False),
        (12, 500.0, "LATE_EVENT", False),
        (13, 500.0, None, True),
        (14, 500.0, "DUPLICATE_EVENT", False),
        (15, 500.0, "DUPLICATE_EVENT", False),
        (16, 500.0, None, True),
        (17, 500.0, "DUPLICATE_EVENT", False),
    ]


def test_dlq_republish_appends_each_recovered_payment_once(run):
    dlq = make_output_topic(
        make_output_payload(10, "fixed on both days", amount=-1.0, raw_json="as sent"),
        make_output_payload(11, "fixed on the last day", amount=-1.0),
        make_output_payload(12, "sent twice", amount=-1.0),
        make_output_payload(13, "sent twice"),
        make_output_payload(14, "paid already"),
    )
    fixes = [
        make_dlq_fix(1, letter=0, amount=70.0),
        *[make_dlq_fix(12 + offset, offset, amount=80.0) for offset in range(3)],
    ]
    valid = make_output_topic(make_output_payload(2, "paid already"))
    appended_df = run(
        "dlq_republish_job", dlq_messages=dlq, valid_messages=valid, dlq_fixes=fixes
    )
    actual = to_sorted_tuples(appended_df, "kafka_offset", "run_number", "json_value")
    assert [(offset, run_number) for offset, run_number, _ in actual] == [
        (10, 1),
        (11, 2),
        (13, 1),
    ]
    assert actual[0][2] == (
        '{"user_id":"fixed on both days","amount":70.0,"timestamp":"2026-03-02T12:00:00Z","source":"web",'
        '"kafka_timestamp":"2026-03-02T12:00:00.000Z","kafka_offset":10,"kafka_partition":0,"raw_json":"as sent",'
        '"event_time":"2026-03-02T12:00:00.000Z","is_valid":true}'
    )


def test_detail_report_formats_lines(run):
    messages = make_input_topic(
        (0, payload(amount=1_250_000.5)),
        (9, payload(user_id="a\tname that is too long", amount=-1e12, source="")),
        (50, "plain words"),
    )
    report = run("stream_detail_report", txn_messages=messages)
    assert to_sorted_tuples(
        report,
        "kafka_offset",
        "batch_id",
        "total_count",
        "valid_count",
        "invalid_count",
        "report_line",
    ) == [
        (
            0,
            0,
            2,
            1,
            1,
            "  \u2705 ann             1,250,000 web        True       -                        ",
        ),
        (
            1,
            0,
            2,
            1,
            1,
            "  \u274c a\tname that  -1,000,000,000,000 NULL       False      INVALID_AMOUNT_RANGE     ",
        ),
        (
            2,
            1,
            1,
            0,
            1,
            "  \u274c NULL                 NULL NULL       False      MISSING_USER_ID          ",
        ),
    ]


def test_state_metrics_track_inserts_and_evictions(run):
    messages = make_input_topic(
        *[
            (0, payload(user_id="on time")),
            (0, payload(600, user_id="fast clock")),
            (0, payload(-165)),
        ],
        (165, payload(user_id="on time")),
        *[(175, payload(user_id="on time")), (175, payload(175))],
        (765, "plain words"),
        (775, "plain words"),
    )
    assert [
        counts
        for _, *counts in to_sorted_tuples(
            run("stream_state_metrics", txn_messages=messages)
        )
    ] == [
        [3, 5, 3, 1, 2],
        [1, 4, 0, 0, 2],
        [2, 2, 1, 1, 2],
        [1, 1, 0, 1, 1],
        [1, 0, 0, 1, 0],
    ]


def test_dlq_retry_tracks_status_and_attempts(run):
    invalid_payloads = [
        make_output_payload(offset, "ann", amount=-1.0, source="fax")
        for offset in range(4)
    ]
    fixes = [
        *[
            make_dlq_fix(1, letter=0, amount=5.0),
            make_dlq_fix(4, letter=0, source="pos"),
            make_dlq_fix(8, letter=0, amount=-5.0),
        ],
        *[
            make_dlq_fix(2, letter=1, amount=0.0),
            make_dlq_fix(3, letter=1, amount=5.0),
            make_dlq_fix(6, letter=1),
            make_dlq_fix(9, letter=1, source="pos"),
        ],
        *[make_dlq_fix(5, letter=2, source="pos")] * 3,
    ]
    result_df = run(
        "stream_dlq_retry",
        dlq_messages=make_output_topic(
            *invalid_payloads, make_output_payload(4, "faultless")
        ),
        dlq_fixes=fixes,
    )
    assert to_sorted_tuples(
        result_df, "kafka_offset", "status", "attempts", "last_reason", "settled_at"
    ) == [
        (0, "recovered", 2, None, datetime(2026, 3, 2, 16)),
        (1, "parked", 3, "INVALID_SOURCE", datetime(2026, 3, 2, 18)),
        (2, "waiting", 1, "INVALID_AMOUNT_RANGE", None),
        (3, "waiting", 0, "INVALID_AMOUNT_RANGE", None),
    ]


def test_history_upsert_keeps_earliest_record_per_payment(run):
    def make_history_row(
        offset: int, user_id: str, arrived: int, amount: float
    ) -> tuple:
        return offset, 0, time_at(arrived), user_id, amount, BASE_TIME, "pos"

    history = [
        make_history_row(5, "ann", 5, 1.0),
        make_history_row(6, "ann", 6, 2.0),
        make_history_row(7, "bo", 7, 3.0),
        make_history_row(8, "cy", 8, 4.0),
    ]
    valid = make_output_topic(
        make_output_payload(9, "ann", arrived=9),
        make_output_payload(3, "bo", arrived=3, source=None),
        make_output_payload(8, "cy", arrived=8),
        make_output_payload(11, "di", arrived=11, amount=6.0),
        make_output_payload(10, "di", arrived=10, amount=7.0),
        make_output_payload(12, "no amount", amount=None),
    )
    merged_df = run("history_upsert", txn_history=history, valid_messages=valid)
    assert to_sorted_tuples(
        merged_df, "user_id", "kafka_offset", "amount", "source", "merge_action"
    ) == [
        ("ann", 5, 1.0, "pos", "kept"),
        ("bo", 3, 500.0, None, "updated"),
        ("cy", 8, 4.0, "pos", "kept"),
        ("di", 10, 7.0, "web", "inserted"),
    ]


def test_sink_reconciliation_counts_missing_and_duplicate_offsets(run):
    valid = make_output_topic(
        *[make_output_payload(offset, "ann") for offset in (10, 10, 11, 19)],
        make_output_payload(7, "ann", partition=1),
    )
    dlq = make_output_topic(
        *[make_output_payload(offset, "ann") for offset in (11, 13, 17)],
        {"note": "no origin"},
    )
    # Of the offsets 10 to 19, these reached neither topic: 12, 14 to 16, and 18.
    assert to_sorted_tuples(
        run("sink_reconciliation", valid_messages=valid, dlq_messages=dlq)
    ) == [
        (0, 10, 19, 2, 2, 1, 5, 3, 2),
        (1, 7, 7, 1, 0, 0, 0, 0, 0),
    ]

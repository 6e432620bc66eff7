"""Generate a small edge-case dataset with many ties, duplicates, nulls and malformed values.

All data, including the corrupted text, is synthetic. Values are sampled from small pools to force
collisions, timestamps span midnight, and offsets cross offset block boundaries.
"""

import json
import math
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.building import ABSENT, make_arrow_table, format_timestamp
from txnsieve.schemas import TABLE_SCHEMAS

START = datetime(2026, 3, 1, 22, 30, tzinfo=UTC)
FIRST_OFFSET = 2**32 - 40
PARTITIONS = (0, 1, 7)

USER_IDS = (
    "ann",
    "ann",
    "ann",
    "bo",
    "cy",
    "Ann",
    " ann",
    "zé",
    "ze\u0301",
    "\U0001f600" * 14,
    "\uff5e",
    "\t",
)
EDGE_CASE_USER_IDS = (
    "",
    "  ",
    None,
    ABSENT,
    5,
    {"id": [1, "x"]},
    True,
    'a": "b\\',
    "line\nbreak\x01\x7f",
)
EDGE_CASE_AMOUNTS = (
    None,
    ABSENT,
    0,
    -0.25,
    0.99,
    1,
    2.5,
    1e7,
    1e7 + 0.01,
    2e23,
    5e-4,
    "12.5",
    "1e3",
    "NaN",
    "INF",
    "",
    [1],
)
SOURCES = ("web", "web", "mobile", "pos", None, ABSENT)
EDGE_CASE_SOURCES = ("", " POS ", "Mobile", "kiosk", "none", 7, "\u212aiosk")
EDGE_CASE_TIMESTAMPS = (
    *(
        None,
        ABSENT,
        "",
        " ",
        1772400000,
        "1772400000",
        "177240000",
        "soon",
        "1970-01-01T00:00:00Z",
    ),
    *(
        "2026-02-30T10:00:00Z",
        "2026-03-01T24:00:00Z",
        "2026-03-01T23:59:60Z",
        "2026-03-01T9:00:00Z",
    ),
    *(
        "2026-03-01T23:00:00.987Z",
        "2026-03-02T05:00:00+07:00",
        "2026-03-01T20:00:00-03:30",
        " 2026-03-01T23:00:00Z ",
    ),
    *(
        "01-03-2026 23:00:00",
        "31-02-2026 23:00:00",
        "2026/03/01 23:00:00",
        "2026-03-01T23:00:00Z\n",
    ),
)
MALFORMED_PAYLOADS = (
    *(
        None,
        b"",
        b"  ",
        b"null",
        b"{}",
        b"[]",
        b"12",
        b"plain words",
        b'"{\\"user_id\\": \\"ann\\"}"',
        b"\xff\xfe",
    ),
    b'[{"user_id": "ann", "amount": 5}]',
    b'{"user_id": "ann", "amount": 5, "timest',
    b'{"user_id": "caf\xe9", "amount": 5}',
    b'{"user_id": "ann",\r\n "amount": 1e400, "User_ID": null}',
    b'{"user_id": "ann", "amount": 5, "amount": "six", "user_id": "bo"}',
    b'{"user\\u005fid": "ann", "amount": "x", "amount": 7, "source": "web", "source": null}',
)
EXTRA_FIELDS = (
    {},
    {},
    {},
    {},
    {"currency": "EUR"},
    {"tags": ["a", {"b": "c"}]},
    {"retry": False, "device": None},
)
ERROR_REASONS = (
    "INVALID_SOURCE",
    "INVALID_TIMESTAMP_FORMAT",
    "INVALID_TIMESTAMP_FORMAT",
    "LATE_EVENT",
    "other",
    None,
)

RULES = [
    (9, "current", 1, "NO_USER", "user_id", "required", None, None, None),
    (4, "current", 2, "RANGE", "amount", "range", 1.0, 1e7, None),
    (3, "current", 2, "SOURCE", "source", "one_of", None, None, ["web", "pos", None]),
    (5, "current", 3, "TIME", "event_time", "required", None, None, None),
    (6, "strict", 1, "SHORT", "user_id", "length", 3.0, None, None),
    (7, "strict", 2, "NAN", "amount", "range", None, None, None),
    (8, "strict", 3, "ANY_SOURCE", "source", "one_of", None, None, None),
    (1, "void", 1, "NEVER", "Amount", "required", None, None, None),
    (2, "void", 1, "NEVER", "amount", "length", 9.0, 9.0, None),
    (10, "void", 1, "NEVER", "user_id", "regex", None, None, None),
]
SCHEMAS = [
    *[(version, "user_id", "string", True) for version in (1, 2, 3)],
    *[(version, "amount", "number", True) for version in (1, 2)],
    *[
        (version, name, "string", False)
        for version in (1, 2, 3)
        for name in ("timestamp", "source")
    ],
    (2, "currency", "string", True),
    (3, "amount", "string", True),
    (3, "tags", "array", False),
]


def _encode_json(fields: Mapping[str, object]) -> bytes:
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    ).encode()


def _generate_payment(
    rng: Random, arrival: datetime, error_rate: float
) -> dict[str, object]:
    def sample_value(default: object, edge_cases: tuple) -> object:
        return rng.choice(edge_cases) if rng.random() < error_rate else default

    batch_start = arrival.replace(second=arrival.second // 10 * 10, microsecond=0)
    delay = rng.choice((0, 0, 0, 0, 10, 10, 20, 170, 171, 900, -10, -11, -600))
    return {
        "user_id": sample_value(rng.choice(USER_IDS), EDGE_CASE_USER_IDS),
        "amount": sample_value(
            rng.choice((100, 250, 250, 999.5, 40_000)), EDGE_CASE_AMOUNTS
        ),
        "timestamp": sample_value(
            format_timestamp(batch_start - timedelta(seconds=delay)),
            EDGE_CASE_TIMESTAMPS,
        ),
        "source": sample_value(rng.choice(SOURCES), EDGE_CASE_SOURCES),
    }


def _generate_topic_rows(
    rng: Random, messages: list[tuple[datetime, str | None, bytes | None]]
) -> list[tuple]:
    offsets = dict.fromkeys(PARTITIONS, FIRST_OFFSET)
    rows = []
    for message in messages:
        partition = rng.choice(PARTITIONS)
        offsets[partition] += rng.choices((1, 3, 70_000), (96, 3, 1))[0]
        rows.append((offsets[partition], partition, *message))
    rng.shuffle(rows)
    return rows


def _generate_input_topic(rng: Random) -> list[tuple]:
    # 2.5 hours of traffic with one spike, a 15-minute gap and a period with a high rate of invalid payloads.
    bursts = [
        second
        for second in range(0, 9_000, 10)
        if not 4_000 <= second < 4_900 and rng.random() < 0.25
    ]
    seconds = [*bursts * 3, *[5_390] * 450, *list(range(5_400, 5_600, 10)) * 4]
    messages = []
    for second in sorted(seconds):
        arrival = START + timedelta(
            seconds=second + rng.choice((0, 0, 0.001, 4.5, 9.999999, 10, -25))
        )
        fields = _generate_payment(
            rng, arrival, 0.4 if 5_400 <= second < 5_600 else 0.07
        )
        value = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.07
            else _encode_json(fields | rng.choice(EXTRA_FIELDS))
        )
        messages.append((arrival, rng.choice((*USER_IDS[:5], "", None)), value))
    return _generate_topic_rows(rng, messages)


def _format_timestamp_millis(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def _generate_output_topic(rng: Random, is_valid: bool) -> list[tuple]:
    messages = []
    for _ in range(400):
        offset_delta = rng.randrange(150)
        arrival = START - timedelta(
            minutes=20 * (offset_delta % 90), milliseconds=rng.choice((0, 120))
        )
        payment = _generate_payment(rng, arrival, 0.05 if is_valid else 0.3)
        fields = payment | {
            "kafka_timestamp": _format_timestamp_millis(arrival),
            "kafka_offset": FIRST_OFFSET + offset_delta,
            "kafka_partition": rng.choice(PARTITIONS),
            "raw_json": rng.choice(
                (_encode_json(payment).decode(),) * 8 + ("{cut", ABSENT)
            ),
            "event_time": _format_timestamp_millis(
                arrival.replace(second=0, microsecond=0)
            ),
            "error_reason": ABSENT if is_valid else rng.choice(ERROR_REASONS),
            "is_valid": is_valid,
        }
        if rng.random() < 0.12:
            invalid_values = {
                "kafka_offset": ("12", 1.5, 2**63),
                "kafka_partition": (2**31, None),
                "is_valid": ("true", 1),
            }
            name = rng.choice((*invalid_values, "kafka_timestamp", "event_time"))
            fields[name] = rng.choice(invalid_values.get(name, (ABSENT, 17, True)))
        value = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.05
            else _encode_json(fields)
        )
        messages.append(
            (
                arrival
                + timedelta(
                    seconds=rng.choice((-0.0005, 3, 10, 10, 10.001, 180, 4_000))
                ),
                None,
                value,
            )
        )
    return _generate_topic_rows(rng, messages)


def _generate_dlq_fixes(rng: Random, dlq_messages: list[tuple]) -> list[tuple]:
    fixes = []
    for fix_id in rng.sample(range(1_000), 400):
        offset, partition, *_ = rng.choice(
            (*dlq_messages[:120], (5, 0), (FIRST_OFFSET, 99))
        )
        choices = (
            ("ann", "bo", " "),
            (250.0, -1.0, math.nan),
            (format_timestamp(START), "soon"),
            ("web", "kiosk"),
        )
        new_values = [
            rng.choice(values) if rng.random() < 0.35 else None for values in choices
        ]
        fixes.append(
            (
                fix_id,
                partition,
                offset,
                START + timedelta(minutes=rng.randrange(-3, 9)),
                *new_values,
                None,
            )
        )
    return fixes + fixes[:60]


def _generate_commits(rng: Random, messages: list[tuple]) -> list[tuple]:
    commits = [("validator", 99, 5, START), ("Validator", 7, 0, START)]
    for _ in range(150):
        offset, partition, arrival, *_ = rng.choice(messages)
        group = (
            rng.choice(("validator", "archiver", "")) if partition != 7 else "archiver"
        )
        committed_at = arrival + timedelta(
            seconds=rng.choice((-9_000, 0, 0, 3_600, 3_601, 7_000))
        )
        if group != "validator" or arrival < START + timedelta(seconds=5_395):
            commits += [
                (group, partition, offset + delta, committed_at)
                for delta in rng.choices((0, 1, 2), k=2)
            ]
    return commits


def _generate_history(rng: Random) -> list[tuple]:
    amounts_by_user = {
        "ann": [round(rng.lognormvariate(5.5, 0.4)) for _ in range(120)]
        + [1, 9e3, 8e4, 1e7],
        "Ann": [250] * 12,
        " ann": [250] * 14 + [9_000],
        "bo": [100, 200] * 4 + [1e6],
        "cy": [100, 101] * 10 + [2.2**power * 100 for power in range(1, 15)],
        "": [rng.uniform(1, 500) for _ in range(10)] + [0.5, 2e7, math.nan, -math.inf],
    }
    rows = []
    for user_id, amounts in amounts_by_user.items():
        for amount in amounts:
            event_time = START - timedelta(
                minutes=rng.choice((20, 160)) * rng.randrange(90)
            )
            arrival = event_time + timedelta(seconds=rng.choice((-1, 0, 5)))
            kafka_metadata = (FIRST_OFFSET + len(rows), rng.choice(PARTITIONS), arrival)
            rows.append(
                (
                    *kafka_metadata,
                    user_id,
                    float(amount),
                    event_time,
                    rng.choice(("web", "pos", "none", "", None)),
                )
            )
    return rows + rng.sample(rows, 30)


def _generate_reviews(rng: Random, history: list[tuple]) -> list[tuple]:
    positions = [
        (partition, offset)
        for offset, partition, *_ in rng.choices([*history, (5, 0)], k=300)
    ]
    labels = rng.choices((True, False, False, None), k=len(positions))
    return [
        (i, *positions[i], labels[i], START + timedelta(hours=rng.randrange(2)))
        for i in range(len(positions))
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    messages = _generate_input_topic(rng)
    dlq_messages = _generate_output_topic(rng, is_valid=False)
    history = _generate_history(rng)
    return {
        "txn_messages": messages,
        "valid_messages": _generate_output_topic(rng, is_valid=True),
        "dlq_messages": dlq_messages,
        "dlq_fixes": _generate_dlq_fixes(rng, dlq_messages),
        "consumer_commits": _generate_commits(rng, messages),
        "txn_history": history,
        "amount_reviews": _generate_reviews(rng, history),
        "validation_rules": RULES,
        "payload_schemas": SCHEMAS,
    }


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)

"""Tests for archiving topics, shifting message timestamps and republishing repaired dead letters to the valid topic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array

from tests.building import time_at, collect_by_offset, make_df, payload, topic
from tests.comparing import assert_tables_equal, run_sql, to_sorted_tuples
from txnsieve import classify
from txnsieve.cli import main
from txnsieve.functions.json_text import decode_utf8
from txnsieve.operators.routing import decode_outgoing
from txnsieve.plans.broker.restamping import (
    rebase_log_timestamps,
    shift_message_timestamps,
)
from txnsieve.plans.dead_letters.republishing import republish_letters
from txnsieve.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS
from txnsieve.sinks.topics import ArchivedTopic
from txnsieve.sources.files import stream_archived_messages
from txnsieve.sources.tables import read_output_topics, read_table
from txnsieve.sql import load_sql
from txnsieve.streaming.archiving import (
    TopicArchiveJob,
    archive_topics,
    with_topic_names,
)
from txnsieve.workspace import Folder


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


def test_archive_stores_raw_bytes_exactly_once_without_rewriting_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    archive_dir = tmp_path / "archive"
    # The malformed bytes are synthetic test data. The last message arrived on the day before the others.
    values = [None, b"", b"\xff\xfe{", b"same", b"same"]
    messages = topic(spark, values, arrivals=[0.000001, 43_199, 43_200, 0, -43_201])
    messages.filter("kafka_offset < 3").write.parquet(str(input_dir))
    topics = {"payments": stream_archived_messages(spark, str(input_dir))}

    def inject_failure(_: int) -> None:
        raise RuntimeError("planned failure")

    failing_job = TopicArchiveJob(spark, str(archive_dir))
    failing_job.observer = inject_failure
    with pytest.raises(StreamingQueryException, match="planned failure"):
        failing_job.start(with_topic_names(topics)).finish()
    initial_mtimes = get_parquet_mtimes(archive_dir)

    messages.filter("kafka_offset >= 3").write.parquet(str(input_dir), mode="append")
    archive = archive_topics(spark, topics, str(archive_dir))
    assert_tables_equal(archive.select(*messages.columns), messages)
    assert collect_by_offset(archive, "arrival_date") == [
        date(2026, 3, day) for day in (2, 2, 3, 2, 1)
    ]
    final_mtimes = get_parquet_mtimes(archive_dir)
    assert initial_mtimes and initial_mtimes.items() < final_mtimes.items()
    archive_topics(spark, topics, str(archive_dir))
    assert get_parquet_mtimes(archive_dir) == final_mtimes


def test_restamping_archived_topic_to_current_time_preserves_classification(
    spark, sample_dir, tmp_path
):
    start_time = datetime.now(UTC).replace(tzinfo=None)
    assert (
        main(
            [
                "archive",
                "--data",
                sample_dir,
                "--work-dir",
                f"{tmp_path}/archive",
                "--until-done",
            ]
        )
        == 0
    )
    main(
        [
            "restamp",
            "--input",
            f"{tmp_path}/archive/messages/topic=transactions",
            "--output",
            f"{tmp_path}/log",
        ]
    )

    restamped_df = spark.read.parquet(f"{tmp_path}/log")
    columns = (*POSITION_COLUMNS, "kafka_key", "error_reason")
    original_df = read_table(spark, sample_dir, "txn_messages")
    assert restamped_df.schema == original_df.schema
    assert abs(
        to_sorted_tuples(restamped_df, "kafka_timestamp")[0][0] - start_time
    ) < timedelta(minutes=10)
    assert to_sorted_tuples(classify(restamped_df), *columns) == to_sorted_tuples(
        classify(original_df), *columns
    )


def test_restamping_preserves_payload_except_its_event_timestamp(spark, tmp_path):
    # The malformed bytes are synthetic test data.
    template = b'{"note": "\xff\xe2 %s 2026-03-02T11:00:00Z", "timestamp": "%s"}'
    unchanged = [
        None,
        b"",
        b'{"timestamp": "2026-03-02T12:00:00Z"',
        payload(timestamp="2026-03-02 12:00:00").encode(),
    ]
    max_timestamp_payload = payload(timestamp="9999-12-31T23:59:59Z").encode()
    values = [
        template % ((b"2026-03-02T11:59:58Z",) * 2),
        *unchanged,
        max_timestamp_payload,
    ]

    messages = topic(spark, values, arrivals=[7.25, 8, 9, 10, 11, 61])
    restamped_df = rebase_log_timestamps(
        messages, str(tmp_path / "log"), datetime(2030, 1, 1, 0, 0, 59)
    )
    assert collect_by_offset(restamped_df, "kafka_value") == [
        template % ((b"2029-12-31T23:59:58Z",) * 2),
        *unchanged,
        max_timestamp_payload,
    ]
    assert to_sorted_tuples(restamped_df, "kafka_timestamp")[0] == (
        datetime(2030, 1, 1, 0, 0, 7, 250_000),
    )


def test_restamping_needs_no_shuffle(odd_messages, capsys):
    shift_message_timestamps(odd_messages, 60).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_archived_topic_appends_contiguous_offsets_per_partition(spark, tmp_path):
    archive = make_df(
        spark,
        MESSAGE_SCHEMA,
        [(2**33, 0, time_at(0), None, b"old"), (6, 2, time_at(0), None, b"old")],
    )
    archived_topic = ArchivedTopic(archive, Folder(spark, str(tmp_path)))
    outgoing = [(i % 2, i * 10_000, f"user {i % 9}", "new") for i in range(40)]
    for _ in range(2):
        archived_topic.append(
            make_df(
                spark,
                "kafka_partition int, kafka_offset bigint, key string, value string",
                outgoing,
            )
        )

    by_partition = (
        archived_topic.read()
        .groupBy("kafka_partition")
        .agg(sort_array(collect_list("kafka_offset")))
    )
    offsets = dict(by_partition.collect())
    assert sum(map(len, offsets.values())) == 82
    for partition, start_offset in {0: 2**33, 1: 0, 2: 6}.items():
        assert offsets[partition] == list(
            range(start_offset, start_offset + len(offsets[partition]))
        )
    assert (
        archived_topic.additions()
        .select("kafka_key", "kafka_partition")
        .distinct()
        .count()
        == 9
    )


def test_retry_after_partial_failure_publishes_no_duplicates(spark, odd_dir, tmp_path):
    class FailingTopic(ArchivedTopic):
        def append(self, messages: DataFrame) -> None:
            super().append(messages.filter("kafka_offset % 2 = 0"))
            raise RuntimeError("planned failure")

    (archive, dlq), fixes = read_output_topics(spark, odd_dir), read_table(
        spark, odd_dir, "dlq_fixes"
    )
    folder = Folder(spark, str(tmp_path / "topic"))
    with pytest.raises(RuntimeError, match="planned failure"):
        republish_letters(FailingTopic(archive, folder), dlq, fixes, str(tmp_path))
    valid_topic = ArchivedTopic(archive, folder)
    first_attempt_count = valid_topic.additions().count()
    republish_letters(valid_topic, dlq, fixes, str(tmp_path))

    expected = to_sorted_tuples(
        run_sql(load_sql("dlq_reprocess"), odd_dir), *POSITION_COLUMNS, "new_reason"
    )
    source_positions = to_sorted_tuples(
        decode_outgoing(
            valid_topic.additions().select(decode_utf8("kafka_value").alias("value"))
        ),
        *POSITION_COLUMNS,
    )
    assert 0 < first_attempt_count < len(source_positions)
    assert source_positions == [row[:2] for row in expected if row[2] is None]

    failures = set(
        to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "still_failing")),
            *POSITION_COLUMNS,
            "new_reason",
        )
    )
    assert failures >= {row for row in expected if row[2]}
    assert [reason for *_, reason in failures - set(expected)] == [
        "DUPLICATE_EVENT"
    ] * first_attempt_count
    readable_flags = run_sql(load_sql("decode_sink_messages"), odd_dir)[
        "is_readable"
    ].to_pylist()
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).count()
        == readable_flags.count(False)
        > 0
    )


def test_rerun_without_new_fixes_appends_nothing_to_archived_topic(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        main(
            [
                "reprocess",
                "--data",
                odd_dir,
                "--output",
                f"{tmp_path}/out",
                "--continue-topic",
                f"{tmp_path}/topic",
            ]
        )
    recovered_count = (
        run_sql(load_sql("dlq_reprocess"), odd_dir)["is_recovered"]
        .to_pylist()
        .count(True)
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/topic").groupBy("micro_batch").count()
    ) == [(1, recovered_count)]

"""End-to-end tests for the Kafka jobs, using a fake Kafka connector."""

import json
import sys
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark import cloudpickle

from tests import stand_in_broker
from tests.building import BASE_TIME, payload, format_timestamp
from tests.comparing import to_sorted_tuples
from tests.odd_tables import write_tables
from tests.stand_in_broker import FakeKafkaDataSource, append, messages
from txnsieve.cli import main
from txnsieve.cli.arguments import parse_arguments
from txnsieve.plans.broker.topics import peek
from txnsieve.sinks.outputs import KafkaOutputs
from txnsieve.sources.kafka import KafkaSource
from txnsieve.sources.tables import read_table
from txnsieve.streaming.archiving import TopicArchiveJob
from txnsieve.streaming.job import RunningJob
from txnsieve.streaming.stateless_routing import IndependentOutputsJob
from txnsieve.streaming.validator import TransactionJob, start_live_job


@pytest.fixture
def broker(spark, tmp_path, monkeypatch) -> Path:
    cloudpickle.register_pickle_by_value(stand_in_broker)
    monkeypatch.setattr(spark.sparkContext, "pythonExec", sys.executable)
    spark.dataSource.register(FakeKafkaDataSource)
    for module in ("txnsieve.sources.kafka", "txnsieve.sinks.outputs"):
        monkeypatch.setattr(f"{module}.CONNECTOR", FakeKafkaDataSource.name())
    (tmp_path / "broker").mkdir()
    return tmp_path / "broker"


@pytest.fixture
def serve_until_idle(broker, tmp_path, monkeypatch):
    """Return a function that runs `stream` against the fake broker, stopping once caught up instead of on a signal."""

    def process_available_and_stop(running_job: RunningJob) -> int:
        try:
            for query in running_job.queries:
                query.processAllAvailable()
        finally:
            running_job.stop()
        return 0

    monkeypatch.setattr(RunningJob, "serve", process_available_and_stop)
    command = [
        "stream",
        "--bootstrap-servers",
        str(broker),
        "--work-dir",
        str(tmp_path / "job"),
    ]
    return lambda *options: main(
        [*command, "--trigger-seconds", "0.1", "--log-level", "WARNING", *options]
    )


def send_payments(broker: Path) -> None:
    """Publish three invalid and 240 valid messages, then resend the first valid message."""
    now = datetime.now(UTC)
    valid_payloads = [
        payload(user_id=f"user {i}", timestamp=format_timestamp(now))
        for i in range(240)
    ]
    invalid_payloads = [
        valid_payloads[0],
        payload(amount=-1),
        payload(timestamp=format_timestamp(now - timedelta(minutes=4))),
    ]
    for value in [
        valid_payloads[0],
        *invalid_payloads,
        *valid_payloads[1:],
        valid_payloads[0],
    ]:
        append(broker, "transactions", None, value)


def test_live_job_routes_up_to_200_messages_per_trigger_and_resumes(
    spark, broker, serve_until_idle, tmp_path
):
    send_payments(broker)
    serve_until_idle("--dlq-topic", "rejects")
    append(broker, "transactions", None, "plain words")
    serve_until_idle("--dlq-topic", "rejects")

    error_reasons = [
        json.loads(value)["error_reason"] for _, value, _ in messages(broker, "rejects")
    ]
    assert sorted(error_reasons) == [
        "DUPLICATE_EVENT",
        "INVALID_AMOUNT_RANGE",
        "LATE_EVENT",
        "MISSING_USER_ID",
    ]
    assert all(
        key == json.loads(value)["user_id"]
        for key, value, _ in messages(broker, "transactions_valid")
    )

    job = TransactionJob(
        spark,
        str(tmp_path / "job"),
        outputs=KafkaOutputs(spark, str(broker), dlq_topic="rejects"),
    )
    assert to_sorted_tuples(job.result(), "kafka_offset") == [
        (offset,) for offset in range(245)
    ]
    assert [counts for _, *counts in to_sorted_tuples(job.report.counts())] == [
        [200, 197, 3],
        [44, 44, 0],
        [1, 0, 1],
    ]
    assert to_sorted_tuples(job.report.lines.read(), "running_total") == [
        (197 * 500.0,),
        (241 * 500.0,),
    ]


def test_independent_streams_write_to_valid_and_dlq_topics(
    spark, broker, serve_until_idle, tmp_path
):
    send_payments(broker)
    serve_until_idle("--job", "independent-outputs")
    job = IndependentOutputsJob(
        spark, str(tmp_path / "job"), outputs=KafkaOutputs(spark, str(broker))
    )
    assert Counter(to_sorted_tuples(job.result(), "topic")) == {
        ("transactions_valid",): 242,
        ("transactions_dlq",): 2,
    }


def test_topic_counts_include_published_payments(spark, broker, odd_dir, capsys):
    main(
        [
            "publish",
            "--input",
            f"{odd_dir}/txn_history.parquet",
            "--bootstrap-servers",
            str(broker),
        ]
    )
    main(["inspect", "counts", "--bootstrap-servers", str(broker)])
    (line,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|transactions")
    ]
    assert (
        int(line.split("|")[3])
        == read_table(spark, odd_dir, "txn_history").distinct().count()
    )


def test_live_peek_limits_rows_read_per_partition(spark, broker, capsys):
    send_payments(broker)
    main(["inspect", "peek", "--bootstrap-servers", str(broker)])
    assert capsys.readouterr().out.count("\n|transactions") == 20
    peek({"transactions": KafkaSource(str(broker)).read(spark, limit=20)}).explain()
    assert "LocalLimit 20" in capsys.readouterr().out.rpartition("Exchange")[2]


def test_corrected_dlq_record_is_republished_only_once(
    spark, broker, serve_until_idle, tmp_path
):
    now = format_timestamp(datetime.now(UTC))
    for user in ("ann", "bo"):
        append(
            broker,
            "transactions",
            user,
            payload(user_id=user, amount=-1, timestamp=now),
        )
    serve_until_idle()
    write_tables(
        tmp_path, {"dlq_fixes": [(1, 0, 0, BASE_TIME, None, 700.0, None, None, None)]}
    )
    for _ in range(2):
        main(
            [
                "reprocess",
                "--data",
                str(tmp_path),
                "--bootstrap-servers",
                str(broker),
                "--output",
                f"{tmp_path}/out",
            ]
        )
    ((key, value, _),) = messages(broker, "transactions_valid")
    assert (key, json.loads(value)["amount"]) == (
        messages(broker, "transactions_dlq")[0][0],
        700,
    )


def test_repeated_archive_runs_do_not_duplicate_messages(
    spark, broker, serve_until_idle, tmp_path
):
    command = [
        "archive",
        "--bootstrap-servers",
        str(broker),
        "--work-dir",
        f"{tmp_path}/archive",
    ]
    for topics in (
        ["transactions", "transactions_dlq"],
        ["transactions", "transactions_valid"],
    ):
        for topic in topics:
            append(broker, topic, None, "plain words")
        main([*command, "--trigger-seconds", "0.1"])
    assert to_sorted_tuples(
        TopicArchiveJob(spark, f"{tmp_path}/archive").result(), "topic", "kafka_offset"
    ) == [
        ("transactions", 0),
        ("transactions", 1),
        ("transactions_dlq", 0),
        ("transactions_valid", 0),
    ]


def test_live_job_stays_active_and_triggers_every_ten_seconds(spark, broker, tmp_path):
    send_payments(broker)
    (query,) = start_live_job(spark, str(broker), str(tmp_path / "job")).queries
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    first_trigger, second_trigger = (
        datetime.fromisoformat(progress.timestamp).timestamp()
        for progress in query.recentProgress[:2]
    )
    assert second_trigger // 10 > first_trigger // 10
    assert (
        len(messages(broker, "transactions_valid"))
        + len(messages(broker, "transactions_dlq"))
        == 244
    )


def test_stream_command_defaults_to_ten_second_trigger():
    arguments = parse_arguments(
        ["stream", "--bootstrap-servers", "broker.invalid:9092", "--work-dir", "job"]
    )
    assert (arguments.trigger_seconds, arguments.until_done) == (10, False)

"""Tests for the CLI commands (run in-process) and the streaming service (run as a subprocess)."""

import re
import signal
import subprocess
import sys
import time
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.building import collect_by_offset, payload, format_timestamp, topic
from tests.comparing import assert_matches_sql, to_sorted_tuples
from txnsieve import Policy, classify
from txnsieve.catalog import CATALOG, STREAM_JOBS
from txnsieve.cli import main
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sinks.outputs import FileRoutingSink
from txnsieve.streaming.monitoring import ProgressRecorder
from txnsieve.workspace import Folder


def txnsieve(*args: object) -> int:
    return main([*map(str, args), "--log-level", "WARNING"])


def read_outputs(spark, output_dir: Path):
    return FileRoutingSink(Folder(spark, str(output_dir))).read()


def test_list_prints_all_jobs(capsys):
    assert txnsieve("list") == 0
    assert set(capsys.readouterr().out.split()) >= {*CATALOG, *STREAM_JOBS}


def test_every_job_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in CATALOG if f"| `{name}` |" not in documentation] == []


def test_stream_accepts_source_output_and_policy_options(
    spark, odd_dir, odd_messages, tmp_path
):
    source_args = (
        "--archive",
        f"{odd_dir}/txn_messages.parquet",
        "--max-messages",
        700,
    )
    output_args = (
        "--work-dir",
        tmp_path / "job",
        "--output",
        tmp_path / "routed",
        "--record-progress",
    )
    policy_args = (
        "--max-amount",
        999,
        "--sources",
        "web",
        "kiosk",
        "--batch-seconds",
        60,
        "--ignore-rejected-copies",
    )
    assert (
        txnsieve("stream", *source_args, *output_args, *policy_args, "--until-done")
        == 0
    )

    policy = Policy(
        max_amount=999,
        sources=("web", "kiosk"),
        batch_seconds=60,
        rejected_copies_block=False,
    )
    result_columns = (*POSITION_COLUMNS, "error_reason", "route")
    assert to_sorted_tuples(
        read_outputs(spark, tmp_path / "routed"), *result_columns
    ) == to_sorted_tuples(classify(odd_messages, policy), *result_columns)
    progress = to_sorted_tuples(
        ProgressRecorder(spark, str(tmp_path / "job")).metrics(), "input_rows"
    )
    assert sum(row_count for (row_count,) in progress) == odd_messages.count()


def test_restarted_stream_routes_newly_archived_messages(spark, tmp_path):
    messages = topic(spark, [payload()] * 30, arrivals=range(30))
    archive = str(tmp_path / "archive")
    for predicate in ("kafka_offset < 10", "kafka_offset >= 10"):
        messages.filter(predicate).write.parquet(archive, mode="append")
        assert (
            txnsieve(
                "stream",
                "--archive",
                archive,
                "--work-dir",
                tmp_path / "job",
                "--until-done",
            )
            == 0
        )
    assert collect_by_offset(
        read_outputs(spark, tmp_path / "job" / "outputs"), "kafka_offset"
    ) == [*range(30)]


def test_inbox_stream_uses_wall_clock_time(spark, tmp_path):
    topic(
        spark, [payload(), payload(timestamp=format_timestamp(datetime.now(UTC)))]
    ).write.parquet(str(tmp_path / "inbox"))
    assert (
        txnsieve(
            "stream",
            "--inbox",
            tmp_path / "inbox",
            "--work-dir",
            tmp_path / "job",
            "--until-done",
        )
        == 0
    )
    assert collect_by_offset(
        read_outputs(spark, tmp_path / "job" / "outputs"), "error_reason"
    ) == ["LATE_EVENT", None]


def test_failed_stream_exits_with_status_one(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "made-up.parquet").write_text("not a Parquet file")
    assert (
        txnsieve(
            "stream", "--inbox", tmp_path / "inbox", "--work-dir", tmp_path / "job"
        )
        == 1
    )
    assert not spark.streams.active


def test_service_shuts_down_gracefully_on_sigint(odd_dir, tmp_path):
    options = [
        "--archive",
        f"{odd_dir}/txn_messages.parquet",
        "--work-dir",
        str(tmp_path),
        "--trigger-seconds",
        "1",
    ]
    command = [
        sys.executable,
        "-m",
        "txnsieve",
        "stream",
        "--job",
        "heavy-keys",
        "--master",
        "local[2]",
        *options,
    ]
    with subprocess.Popen(
        command, cwd=Path(__file__).parents[1], stderr=subprocess.DEVNULL
    ) as service:
        try:
            deadline = time.monotonic() + 180
            while not (tmp_path / "checkpoints" / "read" / "commits" / "0").exists():
                assert service.poll() is None and time.monotonic() < deadline
                time.sleep(0.2)
            service.send_signal(signal.SIGINT)
            assert service.wait(60) == 0
        finally:
            service.kill()


def test_ingest(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "payments.jsonl").write_text(payload(source=None))
    path_args = ("--inbox", tmp_path / "inbox", "--work-dir", tmp_path / "job")
    assert txnsieve("ingest", *path_args, "--require-source", "--until-done") == 0
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "job" / "records")), "error_reason"
    ) == [("INVALID_SOURCE",)]


def test_backfill(spark, odd_dir, tmp_path):
    archive = f"{odd_dir}/txn_messages.parquet"
    assert (
        txnsieve(
            "backfill",
            "--input",
            archive,
            "--output",
            tmp_path,
            "--last-date",
            "2026-03-01",
        )
        == 0
    )
    partitions_df = (
        spark.read.parquet(str(tmp_path)).select("arrival_date", "route").distinct()
    )
    assert to_sorted_tuples(partitions_df) == [
        (date(2026, 3, 1), "dlq"),
        (date(2026, 3, 1), "valid"),
    ]


def test_reprocess(spark, odd_dir, tmp_path):
    assert txnsieve("reprocess", "--data", odd_dir, "--output", tmp_path) == 0
    assert Folder(spark, str(tmp_path)).names() == ["dlq", "quarantine", "valid"]


def test_take_over(spark, odd_dir, tmp_path):
    assert (
        txnsieve(
            "take-over",
            "--data",
            odd_dir,
            "--group",
            "never committed",
            "--work-dir",
            tmp_path,
        )
        == 0
    )
    assert_matches_sql(
        read_outputs(spark, tmp_path / "outputs"), "transaction_stream_job", odd_dir
    )


def test_second_merge_preserves_existing_rows(
    spark, odd_dir, empty_dir, tmp_path, capsys
):
    reports = []
    for data_dir in (odd_dir, empty_dir):
        assert txnsieve("merge", "--data", data_dir, "--output", tmp_path) == 0
        reports.append(
            {
                action: int(row_count)
                for action, row_count in re.findall(
                    r"(\w+)\| *(\d+)", capsys.readouterr().out
                )
            }
        )
    assert "inserted" in reports[0] and reports[1] == {"kept": sum(reports[0].values())}


def test_scoring_streams_use_training_artifacts(spark, odd_dir, odd_messages, tmp_path):
    stream_args = (
        "stream",
        "--archive",
        f"{odd_dir}/txn_messages.parquet",
        "--until-done",
    )
    with pytest.raises(SystemExit, match="--learned"):
        txnsieve(*stream_args, "--job", "amount-alerts", "--work-dir", tmp_path)
    assert txnsieve("learn", "--data", odd_dir, "--output", tmp_path) == 0
    for job in ("amount-alerts", "model-scoring"):
        assert (
            txnsieve(
                *stream_args,
                "--job",
                job,
                "--work-dir",
                tmp_path / job,
                "--learned",
                tmp_path,
            )
            == 0
        )

    alerts = spark.read.parquet(str(tmp_path / "amount-alerts" / "alerts"))
    assert_matches_sql(alerts.drop("micro_batch"), "stream_amount_alerts", odd_dir)
    scores = spark.read.parquet(str(tmp_path / "model-scoring" / "scores"))
    assert to_sorted_tuples(scores, *POSITION_COLUMNS) == to_sorted_tuples(
        classify(odd_messages).filter("is_valid"), *POSITION_COLUMNS
    )


@pytest.mark.parametrize(("view", "lines"), [("peek", 60), ("counts", 9)])
def test_inspect(spark, odd_dir, capsys, view, lines):
    assert txnsieve("inspect", view, "--data", odd_dir) == 0
    assert capsys.readouterr().out.count("\n|transactions") == lines


def test_run(spark, odd_dir, tmp_path):
    assert (
        txnsieve("run", "offset_gaps", "--data", odd_dir, "--output", tmp_path / "gaps")
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gaps")), "offset_gaps", odd_dir
    )

"""Streaming results are consistent across micro-batch boundaries, failures and restarts."""

import logging
import threading
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.building import (
    BASE_TIME,
    collect_by_offset,
    payload,
    format_timestamp,
    topic,
)
from tests.comparing import (
    assert_matches_sql,
    assert_tables_equal,
    run_sql,
    to_sorted_tuples,
)
from txnsieve import STRICT_POLICY, classify
from txnsieve.operators.baselines import (
    labelled_payments,
    stored_payments,
    compute_user_baselines,
)
from txnsieve.operators.classification import with_wall_clock
from txnsieve.operators.routing import decode_outgoing
from txnsieve.plans.anomalies.classifier import AnomalyModel
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sinks import batches
from txnsieve.sinks.outputs import FileRoutingSink, KafkaOutputs
from txnsieve.sources.files import stream_json_lines, stream_archived_messages
from txnsieve.sources.replay import Playback, Replay
from txnsieve.sources.tables import read_table
from txnsieve.sql import load_sql
from txnsieve.streaming import console
from txnsieve.streaming.job import MicroBatchJob, replayed, run_over_input
from txnsieve.streaming.letter_retry import LetterRetryJob
from txnsieve.streaming.monitoring import (
    ProgressRecorder,
    QualityMetricsJob,
    stream_progress_metrics,
)
from txnsieve.streaming.recovery import take_over
from txnsieve.streaming.scoring import AmountAlertJob, ModelScoringJob
from txnsieve.streaming.state_metrics import StateMetricsJob
from txnsieve.streaming.stateful_routing import CrossBatchDedupJob, WatermarkRoutingJob
from txnsieve.streaming.stateless_routing import FolderIngestJob, IndependentOutputsJob
from txnsieve.streaming.table_sink import TableSinkJob
from txnsieve.streaming.users import HeavyKeysJob, UserTotalsJob, stream_heavy_keys
from txnsieve.streaming.validator import (
    DetailReportJob,
    RoutingJob,
    TransactionJob,
    live_clock_stream_job,
    process_backlog,
)
from txnsieve.streaming.windows import (
    ClosedWindowsJob,
    WindowUpsertJob,
    WindowUsersJob,
    stream_window_users,
)
from txnsieve.workspace import Folder


@pytest.fixture
def playback(odd_messages):
    with replayed(odd_messages, Replay(min_triggers=5)) as slices:
        yield slices


@pytest.fixture
def stream(playback) -> DataFrame:
    """Return the first of five replay slices."""
    return next(iter(playback))


@pytest.fixture
def survive(spark, playback, tmp_path) -> Callable[..., MicroBatchJob]:
    """Run a job that fails once after its second micro-batch is written, restart it, and return the restarted job."""

    def run_with_restart(
        job_type: Callable[..., MicroBatchJob], source: Playback = playback
    ) -> MicroBatchJob:
        failing_job = job_type(spark, str(tmp_path))
        original_process = failing_job.process

        def process_and_fail(micro_batch: DataFrame, batch_id: int) -> None:
            original_process(micro_batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("planned failure")

        failing_job.process = process_and_fail
        with pytest.raises(StreamingQueryException, match="planned failure"):
            failing_job.replay(source)
        restarted_job = job_type(spark, str(tmp_path))
        restarted_job.replay(source)
        return restarted_job

    return run_with_restart


@pytest.fixture
def awkward_messages(spark) -> DataFrame:
    """Return a payment, its duplicate, a null value, malformed JSON and a twice-delivered message with no user ID."""
    # The malformed JSON is synthetic test data.
    messages = topic(
        spark,
        [payload(), payload(), None, '{"cut', payload(user_id=None)],
        arrivals=[0, 0, 0, 10, 20],
    )
    return messages.union(messages.filter("kafka_offset = 4"))


def test_transaction_job_routes_and_reports_each_batch_exactly_once(survive, odd_dir):
    job = survive(TransactionJob)
    assert_matches_sql(job.result(), "transaction_stream_job", odd_dir)
    assert_matches_sql(job.report.lines.read(), "stream_window_report", odd_dir)
    counts = job.report.counts()
    assert_tables_equal(
        counts, run_sql(load_sql("batch_summary"), odd_dir).select(counts.columns)
    )
    assert job.report.totals.latest().count() < 20


def test_detail_report_batch_ids_continue_after_restart(survive, odd_dir):
    job = survive(DetailReportJob)
    assert_matches_sql(job.result(), "stream_detail_report", odd_dir)
    assert_matches_sql(job.outputs.read(), "transaction_stream_job", odd_dir)


def test_batch_ids_continue_across_empty_and_malformed_micro_batches(
    spark, awkward_messages, tmp_path
):
    for batch_id, offsets in enumerate([[], [0, 1, 2, 3], [], [4]]):
        job = DetailReportJob(spark, str(tmp_path))
        job.process(
            job.prepare(awkward_messages.filter(col("kafka_offset").isin(offsets))),
            batch_id,
        )
    assert to_sorted_tuples(
        job.result(),
        "kafka_offset",
        "batch_id",
        "total_count",
        "valid_count",
        "invalid_count",
    ) == [
        *[(offset, 0, 3, 1, 2) for offset in range(3)],
        (3, 1, 1, 0, 1),
        *[(4, 2, 2, 0, 2)] * 2,
    ]


def test_fully_written_micro_batch_is_logged_but_not_reread(
    spark, awkward_messages, tmp_path, caplog
):
    job, restarted_job = (TransactionJob(spark, str(tmp_path)) for _ in range(2))
    batch_df = job.prepare(awkward_messages)
    job.process(batch_df, 0)
    with caplog.at_level(logging.INFO, "txnsieve"):
        restarted_job.process(
            batch_df.withColumn("source", raise_error("read again").cast("string")), 0
        )
    assert collect_by_offset(restarted_job.result(), "error_reason") == [
        None,
        "DUPLICATE_EVENT",
        *["MISSING_USER_ID"] * 4,
    ]
    assert caplog.messages[-1].startswith("windows of micro-batch 0")


@pytest.mark.parametrize(
    "unwritten", ["route=valid", "window_totals", "reported_batches"]
)
def test_restart_completes_partially_written_micro_batch(
    spark, awkward_messages, tmp_path, monkeypatch, unwritten
):
    job, restarted_job = (DetailReportJob(spark, str(tmp_path)) for _ in range(2))
    batch_df = job.prepare(awkward_messages)
    original_move_to = Folder.move_to

    def move_or_fail(folder: Folder, target: Folder) -> Folder:
        if f"/{unwritten}/" in target.path:
            raise OSError("planned failure")
        return original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="planned failure"
    ):
        patch.setattr(Folder, "move_to", move_or_fail)
        job.process(batch_df, 0)
    restarted_job.process(batch_df, 0)
    assert collect_by_offset(restarted_job.outputs.read(), "route") == [
        "valid",
        *["dlq"] * 5,
    ]
    assert to_sorted_tuples(restarted_job.state(), "total_amount") == [(500.0,)]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "state" / "reported_batches")), "batch_count"
    ) == [(3,)]


def test_reported_micro_batch_is_still_written_to_other_sinks(
    spark, awkward_messages, tmp_path, monkeypatch
):
    job = TransactionJob(spark, str(tmp_path))
    published_counts = []
    batch_df = job.prepare(awkward_messages)
    other_sink = FileRoutingSink(job.folder / "elsewhere")
    monkeypatch.setattr(
        KafkaOutputs,
        "publish",
        lambda _, records: published_counts.append(records.count()),
    )
    for sink in (job.outputs, other_sink, KafkaOutputs(spark, "broker:9092")):
        TransactionJob(spark, str(tmp_path), outputs=sink).process(batch_df, 0)
    assert other_sink.read().count() == 6 and published_counts == [6]


def test_state_metrics_count_replayed_batch_once(survive, playback, odd_dir):
    def make_metrics_job(spark, path: str) -> StateMetricsJob:
        job = StateMetricsJob(spark, path)
        job.waiting = playback.backlog
        return job

    job = survive(make_metrics_job)
    assert_matches_sql(job.result(), "stream_state_metrics", odd_dir)
    assert to_sorted_tuples(job.result(), "batch_time", "backlog", "state_rows")[-1][
        1:
    ] == (0, job.seen.latest().count())


def test_job_fails_when_state_does_not_match_metrics(spark, stream, tmp_path):
    job = StateMetricsJob(spark, str(tmp_path))
    job.state = lambda: job.seen.latest().limit(1)
    with pytest.raises(
        StreamingQueryException, match="remembered payments but holds 1"
    ):
        job.start(stream).finish()


def test_dedup_state_rejects_earlier_duplicate_archived_out_of_order(spark, tmp_path):
    messages = topic(spark, [payload(), payload()], arrivals=[0, 30])
    job = CrossBatchDedupJob(spark, str(tmp_path))
    for archived in (messages.filter("kafka_offset = 1"), messages):
        job.replay(Replay().stage(archived, str(tmp_path / "replay")))
    assert to_sorted_tuples(job.result(), "kafka_offset", "route", "first_offset") == [
        (0, "dlq", 1),
        (1, "valid", None),
    ]


def test_deduplicates_back_to_back_batches_with_explicit_batch_time(spark, tmp_path):
    messages = topic(spark, [payload(), payload()], arrivals=[175, 180])
    job = CrossBatchDedupJob(spark, str(tmp_path))
    with replayed(
        messages.withColumn("batch_time", col("kafka_timestamp"))
    ) as playback:
        job.replay(playback)
    assert collect_by_offset(job.result(), "error_reason") == [None, "DUPLICATE_EVENT"]


def test_deduplicates_across_batches_and_evicts_expired_state(
    survive, odd_dir, odd_messages
):
    job = survive(CrossBatchDedupJob)
    assert_matches_sql(job.result(), "stream_cross_batch_dedup", odd_dir)
    (oldest_event_time,) = to_sorted_tuples(job.seen.latest(), "event_time")[0]
    (last_arrival,) = to_sorted_tuples(odd_messages, "kafka_timestamp")[-1]
    assert last_arrival - oldest_event_time <= timedelta(minutes=3)


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (WatermarkRoutingJob, "stream_watermark_routing"),
        (WindowUpsertJob, "stream_window_upsert"),
        (QualityMetricsJob, "stream_quality_metrics"),
        (UserTotalsJob, "stream_user_totals"),
    ],
)
def test_state_recovers_after_failure_without_double_counting(
    survive, odd_dir, job_type, name
):
    assert_matches_sql(survive(job_type).result(), name, odd_dir)


def test_watermark_persists_across_empty_and_malformed_micro_batches(spark, tmp_path):
    # The malformed JSON is synthetic test data.
    values = [
        None,
        payload(600, user_id=None),
        '{"cut',
        payload(419),
        payload(420),
        payload(420),
    ]
    messages = topic(spark, values, arrivals=[0, 10, 20, 30, 30, 30])
    delivered = messages.union(messages.filter("kafka_offset = 3"))
    job = WatermarkRoutingJob(spark, str(tmp_path))
    for batch_id, offsets in enumerate([[0, 1], [], [2], [3, 4, 5]]):
        job.process(
            job.prepare(delivered.filter(col("kafka_offset").isin(offsets))), batch_id
        )
    expected_reasons = [
        *["MISSING_USER_ID"] * 3,
        *["LATE_EVENT"] * 2,
        None,
        "DUPLICATE_EVENT",
    ]
    assert collect_by_offset(job.result(), "error_reason") == expected_reasons
    assert collect_by_offset(job.result(), "watermark") == [
        None,
        None,
        *[BASE_TIME + timedelta(seconds=420)] * 5,
    ]


def test_closed_windows_are_published_once_and_future_events_are_flagged(
    survive, odd_dir, odd_messages
):
    job = survive(ClosedWindowsJob)
    assert_matches_sql(job.result(), "stream_closed_windows", odd_dir)
    columns = (*POSITION_COLUMNS, "user_id", "event_time", "amount")
    future_events = to_sorted_tuples(
        classify(odd_messages).filter("is_valid AND event_time > batch_time"), *columns
    )
    assert (
        future_events
        and to_sorted_tuples(job.hand_over.read().filter("timing = 'future'"), *columns)
        == future_events
    )


def test_table_sink_stores_valid_events_and_routes_invalid_to_dlq(
    survive, odd_dir, odd_messages
):
    job = survive(TableSinkJob)
    assert_matches_sql(job.result(), "stream_table_sink", odd_dir)
    assert job.payments.folder.names() == [
        "event_date=2026-03-01",
        "event_date=2026-03-02",
    ]
    columns = (*POSITION_COLUMNS, "error_reason", "route")
    assert to_sorted_tuples(job.outputs.read(), *columns) == to_sorted_tuples(
        classify(odd_messages).filter("NOT is_valid"), *columns
    )


def test_each_alert_is_raised_once(spark, survive, odd_dir):
    baselines = compute_user_baselines(
        stored_payments(read_table(spark, odd_dir, "txn_history"), "user_id")
    )
    assert_matches_sql(
        survive(partial(AmountAlertJob, baselines=baselines)).result(),
        "stream_amount_alerts",
        odd_dir,
    )


@pytest.mark.parametrize(
    ("job_type", "undisturbed"),
    [(HeavyKeysJob, stream_heavy_keys), (WindowUsersJob, stream_window_users)],
)
def test_summary_is_independent_of_restarts_and_batch_boundaries(
    spark, survive, odd_dir, job_type, undisturbed
):
    expected = to_sorted_tuples(undisturbed(spark, odd_dir))
    assert expected and to_sorted_tuples(survive(job_type).result()) == expected


def test_scoring_is_exactly_once_and_independent_of_batch_boundaries(
    spark, survive, odd_dir, tmp_path
):
    history = read_table(spark, odd_dir, "txn_history")
    reviews = read_table(spark, odd_dir, "amount_reviews")
    payments = stored_payments(history, "user_id")
    examples = labelled_payments(history, reviews, "user_id")
    AnomalyModel.train(payments, examples, str(tmp_path / "model"))
    make_scoring_job = partial(ModelScoringJob, model_path=str(tmp_path / "model"))
    expected = to_sorted_tuples(
        run_over_input(make_scoring_job(spark, str(tmp_path / "undisturbed")), odd_dir)
    )
    assert expected and to_sorted_tuples(survive(make_scoring_job).result()) == expected


def test_windows_before_unix_epoch_are_not_dropped(spark, tmp_path):
    seconds = [60 * minute - int(BASE_TIME.timestamp()) for minute in range(-20, 10)]
    messages = topic(
        spark, [payload(event_seconds) for event_seconds in seconds], arrivals=seconds
    )
    window_starts = [
        (datetime(1970, 1, 1) + timedelta(minutes=minute),) for minute in range(-20, 10)
    ]
    for job_type, expected in (
        (WindowUsersJob, window_starts),
        (ClosedWindowsJob, window_starts[:-4]),
    ):
        job = job_type(spark, str(tmp_path / job_type.__name__))
        with replayed(messages, Replay(min_triggers=3)) as playback:
            job.replay(playback)
        assert to_sorted_tuples(job.result(), "window_start") == expected


def test_running_job_bounds_retained_staging_and_changelog_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
    job = UserTotalsJob(spark, str(tmp_path))
    seconds = range(0, 100, 10)
    counts = []
    with replayed(
        topic(spark, map(payload, seconds), arrivals=seconds),
        Replay(max_rows_per_trigger=1),
    ) as playback:
        running_job = None
        for stream in playback:
            running_job = running_job or job.start(stream, trigger_seconds=0.02)
            for query in running_job.queries:
                # The first call can return early if a source poll started before the new data arrived.
                query.processAllAvailable()
                query.processAllAvailable()
            counts += [
                len((job.folder / name).names())
                for name in ("user_changes", "user_totals/changes")
            ]
        running_job.stop()
    assert to_sorted_tuples(job.result(), "user_id", "trx_count") == [("ann", 10)]
    assert len(counts) == 20 and max(counts) <= 4


def test_each_retried_dead_letter_is_resolved_once(spark, survive, odd_dir):
    dlq = read_table(spark, odd_dir, "dlq_messages")
    fixes = read_table(spark, odd_dir, "dlq_fixes")
    with replayed(
        fixes, Replay(min_triggers=4, time_column="submitted_at", identity=["fix_id"])
    ) as playback:
        job = survive(partial(LetterRetryJob, dlq=dlq), playback)
    assert_matches_sql(job.result(), "stream_dlq_retry", odd_dir)
    resolved = to_sorted_tuples(
        job.result().filter("status <> 'waiting'"), *POSITION_COLUMNS, "status"
    )
    assert to_sorted_tuples(job.settled.read(), *POSITION_COLUMNS, "status") == resolved
    assert {status for *_, status in resolved} == {"recovered", "parked"}


def test_one_output_stream_finishes_while_the_other_is_stopped(
    spark, odd_dir, tmp_path
):
    job = IndependentOutputsJob(spark, str(tmp_path))
    stream = stream_archived_messages(spark, f"{odd_dir}/txn_messages.parquet")
    job.start_route(stream, "dlq").awaitTermination()
    dlq_count = job.stored("dlq").count()
    assert dlq_count and job.stored("valid").isEmpty()

    job.start(stream).finish()
    assert_matches_sql(job.result(), "stream_independent_outputs", odd_dir)
    decoded_df = decode_outgoing(job.stored("dlq").select("key", "value"))
    assert decoded_df.filter("key <=> user_id AND NOT is_valid").count() == dlq_count


def test_single_trigger_processes_one_micro_batch(
    spark, stream, odd_messages, tmp_path
):
    job = RoutingJob(spark, str(tmp_path))
    job.start(stream).finish()
    assert 0 < job.result().count() < odd_messages.count() / 2


def test_interrupt_lets_current_micro_batch_commit(spark, stream, tmp_path):
    job = RoutingJob(spark, str(tmp_path))
    interrupted = threading.Event()
    original_process = job.process

    def interrupt_and_process(micro_batch: DataFrame, batch_id: int) -> None:
        interrupted.set()
        original_process(micro_batch, batch_id)

    job.process = interrupt_and_process
    job.start(stream, trigger_seconds=3_600).finish(interrupted)
    assert (tmp_path / "checkpoints" / "read" / "commits" / "0").exists()
    assert not spark.streams.active


def test_interrupted_replay_resumes_without_data_loss(
    spark, playback, odd_dir, tmp_path
):
    job = RoutingJob(spark, str(tmp_path))
    interrupted = threading.Event()
    job.observer = lambda _: interrupted.set()
    job.replay(playback, interrupted)
    assert playback.backlog() > 0
    job.replay(playback)
    assert_matches_sql(job.result(), "transaction_stream_job", odd_dir)


def test_stream_does_not_modify_caller_session_config(spark, stream, tmp_path):
    original_conf = spark.conf.getAll
    RoutingJob(spark, str(tmp_path)).start(stream).finish()
    assert spark.conf.getAll == original_conf


def test_stateless_job_rejects_policy_that_requires_state(spark, stream, tmp_path):
    with pytest.raises(ValueError, match="CrossBatchDedupJob"):
        RoutingJob(spark, str(tmp_path), STRICT_POLICY).start(stream)


def test_takeover_commits_new_offsets_once(spark, odd_dir, odd_messages, tmp_path):
    commits = read_table(spark, odd_dir, "consumer_commits")
    for _ in range(2):
        routed = take_over(odd_messages, commits, "validator", str(tmp_path))
    assert_matches_sql(routed, "resume_from_committed_offsets", odd_dir)
    log_end_offsets = odd_messages.groupBy("kafka_partition").agg(
        F.max("kafka_offset") + 1
    )
    new_commits = spark.read.parquet(str(tmp_path / "commits")).filter(
        "kafka_partition <> 99"
    )
    assert to_sorted_tuples(
        new_commits, "kafka_partition", "committed_offset"
    ) == to_sorted_tuples(log_end_offsets)


def test_second_takeover_routes_newly_archived_messages(spark, empty_dir, tmp_path):
    messages = topic(
        spark,
        [payload(user_id=f"user {i}") for i in range(1_000)],
        arrivals=range(1_000),
    )
    commits = read_table(spark, empty_dir, "consumer_commits")
    for size in (400, 1_000):
        archive = messages.filter(col("kafka_offset") < size)
        assert collect_by_offset(
            take_over(archive, commits, "validator", str(tmp_path)), "kafka_offset"
        ) == [*range(size)]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "commits")), "committed_offset"
    ) == [(400,), (1_000,)]


def test_recent_messages_are_classified_in_batches_of_200_regardless_of_trigger_size(
    spark, tmp_path
):
    now = format_timestamp(datetime.now(UTC))
    original_offsets = {150: 0, 250: 0, 399: 200, 400: 200}
    messages = topic(
        spark,
        [
            payload(user_id=f"user {original_offsets.get(i, i)}", timestamp=now)
            for i in range(1_000)
        ],
    )
    expected = [
        "DUPLICATE_EVENT" if offset in (150, 399) else None for offset in range(1_000)
    ]

    messages.write.parquet(str(tmp_path / "txn_messages.parquet"))
    assert (
        collect_by_offset(live_clock_stream_job(spark, str(tmp_path)), "error_reason")
        == expected
    )
    backlog_job = process_backlog(
        messages.filter("kafka_offset < 450"),
        str(tmp_path / "job"),
        max_rows_per_trigger=100,
    )
    assert collect_by_offset(backlog_job.result(), "error_reason") == expected[:450]
    assert to_sorted_tuples(backlog_job.report.counts(), "total_count") == [
        (50,),
        (200,),
        (200,),
    ]


def test_stores_all_detail_lines_and_logs_truncated_line_count(
    spark, odd_dir, tmp_path, caplog
):
    job = TransactionJob(spark, str(tmp_path))
    job.keeps_details = True
    with caplog.at_level(logging.DEBUG, "txnsieve"):
        run_over_input(job, odd_dir)
    details = spark.read.parquet(str(tmp_path / "details"))
    assert_matches_sql(job.details.read(), "stream_detail_report", odd_dir)
    title, _, *lines = caplog.messages[0].split("\n")
    omitted_count = details.filter("micro_batch = 0").count() - console.MAX_LINES
    assert (
        title == f"messages of micro-batch 0 ({omitted_count} earlier lines left out)"
        and len(lines) >= console.MAX_LINES
    )


def test_live_job_classifies_by_wall_clock_and_logs_report(spark, tmp_path, caplog):
    now = datetime.now(UTC)
    fresh, stale = (
        payload(amount=1_234, timestamp=format_timestamp(now - timedelta(minutes=age)))
        for age in (0, 4)
    )
    job = TransactionJob(spark, str(tmp_path))
    with caplog.at_level(logging.DEBUG, "txnsieve"), replayed(
        topic(spark, [fresh, fresh, stale])
    ) as playback:
        job.replay(map(with_wall_clock, playback))
    assert collect_by_offset(job.result(), "error_reason") == [
        None,
        "DUPLICATE_EVENT",
        "LATE_EVENT",
    ]
    detail_row, count_row, window_row = (
        text.splitlines()[-1].split() for text in caplog.messages
    )
    assert (detail_row[-1], count_row[-3:], window_row[-3:]) == (
        "LATE_EVENT",
        ["3", "1", "2"],
        ["1", "1,234", "1,234"],
    )


def test_old_archived_events_are_late_by_wall_clock(spark, odd_dir):
    validation_results = to_sorted_tuples(
        run_sql(load_sql("validate_fields"), odd_dir), *POSITION_COLUMNS, "error_reason"
    )
    expected = [
        (*position, reason or "LATE_EVENT") for *position, reason in validation_results
    ]
    assert (
        to_sorted_tuples(
            live_clock_stream_job(spark, odd_dir), *POSITION_COLUMNS, "error_reason"
        )
        == expected
    )


def test_empty_micro_batch_writes_no_files(spark, tmp_path):
    job = TransactionJob(spark, str(tmp_path))
    job.process(job.prepare(topic(spark, [])), 0)
    assert not any(path.is_file() for path in tmp_path.rglob("*"))


def test_restarted_ingest_reads_only_new_files_and_quarantines_invalid_lines(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    job = FolderIngestJob(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    files = [
        [payload(), "", "  ", f"[{payload()}, {payload()}]"],
        [payload(), ' {"cut', payload(amount=0)],
    ]
    for file_index, lines in enumerate(files):
        (input_dir / f"{file_index}.jsonl").write_text("\n".join(lines))
        job.start(stream_json_lines(spark, str(input_dir))).finish()
    records = spark.read.parquet(str(tmp_path / "job" / "records"))
    assert to_sorted_tuples(records, "status", "error_reason", "raw_json") == [
        *[("accepted", None, payload())] * 2,
        ("quarantined", "INVALID_AMOUNT_RANGE", payload(amount=0)),
        ("quarantined", "MISSING_USER_ID", ' {"cut'),
        ("quarantined", "MISSING_USER_ID", files[0][3]),
    ]


def test_progress_records_account_for_every_input_row(spark, odd_dir, odd_messages):
    records = stream_progress_metrics(spark, odd_dir)
    per_query = records.groupBy("query").agg(
        F.sum("input_rows"),
        F.min("backlog"),
        F.sum("rows_dropped"),
        F.max("state_rows") > 0,
    )
    input_count = odd_messages.count()
    assert to_sorted_tuples(per_query) == [("validate#read", input_count, 0, 0, True)]
    assert records.filter(
        "input_rows > 0 AND (rows_per_second > 0 AND input_lag_seconds > 0) IS NOT TRUE"
    ).isEmpty()


@pytest.mark.parametrize(
    ("job_type", "table"),
    [(TransactionJob, "window_totals"), (CrossBatchDedupJob, "seen_payments")],
)
def test_each_trigger_records_state_size_and_backlog(
    spark, odd_messages, tmp_path, job_type, table
):
    job, expected = job_type(spark, str(tmp_path)), []
    with replayed(odd_messages) as playback, ProgressRecorder(
        spark, str(tmp_path)
    ) as recorder:
        recorder.watch(job, playback.backlog)
        for batch_id, stream in enumerate(playback):
            job.start(stream).finish()
            state_df = spark.read.parquet(
                str(tmp_path / "state" / table / f"micro_batch={batch_id}")
            )
            expected.append(
                (
                    batch_id,
                    state_df.count(),
                    odd_messages.count() - job.result().count(),
                )
            )
    assert (
        to_sorted_tuples(
            recorder.metrics().filter("state_bytes > 0"),
            "micro_batch",
            "state_rows",
            "backlog",
        )
        == expected
    )


def test_records_spark_state_store_metrics(spark, stream, tmp_path):
    with ProgressRecorder(spark, str(tmp_path)) as recorder:
        WindowUsersJob(spark, str(tmp_path)).start(stream).finish()
    assert to_sorted_tuples(
        recorder.metrics().agg(F.max("state_rows") > 0, F.sum("rows_dropped"))
    ) == [(True, 0)]

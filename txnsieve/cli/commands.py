"""CLI subcommand handlers. Their docstrings are used as help text."""

from argparse import Namespace
from contextlib import nullcontext
from dataclasses import fields
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnsieve.catalog import CATALOG, STREAM_JOBS, summary
from txnsieve.config import MESSAGES_PER_TRIGGER, Policy
from txnsieve.operators.baselines import stored_payments, compute_user_baselines
from txnsieve.operators.classification import with_wall_clock
from txnsieve.plans.anomalies.classifier import train_and_evaluate
from txnsieve.plans.broker.restamping import rebase_log_timestamps
from txnsieve.plans.broker.topics import DEFAULT_PEEK_COUNT, count_messages, peek
from txnsieve.plans.dead_letters.reprocessing import reprocess_letters
from txnsieve.plans.dead_letters.republishing import republish_letters
from txnsieve.plans.history.publishing import as_input_messages
from txnsieve.plans.history.upkeep import merge_payments
from txnsieve.plans.validation.backfill import backfill
from txnsieve.schemas import TABLE_SCHEMAS
from txnsieve.session import build_session
from txnsieve.sinks.outputs import FileRoutingSink, KafkaOutputs
from txnsieve.sinks.topics import ArchivedTopic, LiveTopic
from txnsieve.sources.files import stream_json_lines, stream_archived_messages
from txnsieve.sources.kafka import KafkaSource
from txnsieve.sources.replay import Playback, Replay
from txnsieve.sources.tables import (
    TOPIC_TABLES,
    read_messages,
    read_output_topics,
    read_table,
    read_topics,
    table_path,
)
from txnsieve.streaming.archiving import TopicArchiveJob, with_topic_names
from txnsieve.streaming.job import MicroBatchJob, StreamJob, serve
from txnsieve.streaming.monitoring import ProgressRecorder, observe_arrivals
from txnsieve.streaming.recovery import take_over
from txnsieve.streaming.scoring import AmountAlertJob, ModelScoringJob
from txnsieve.streaming.state_metrics import StateMetricsJob
from txnsieve.streaming.stateless_routing import FolderIngestJob, IndependentOutputsJob
from txnsieve.streaming.validator import RoutingJob, TransactionJob
from txnsieve.workspace import Folder

_MAX_DISPLAY_ROWS = 100


def _create_session(args: Namespace) -> SparkSession:
    return build_session(
        f"txnsieve {args.command.__name__}", args.master, dict(args.conf)
    )


def _policy(args: Namespace) -> Policy:
    overrides = {
        field.name: getattr(args, field.name)
        for field in fields(Policy)
        if field.name in args
    }
    return Policy(**{**overrides, "sources": tuple(args.sources)})


def _get_trigger_seconds(args: Namespace) -> float | None:
    return None if args.until_done else args.trigger_seconds


def _build_kafka_source(args: Namespace, topic: str) -> KafkaSource:
    limit = getattr(args, "max_messages", None) or MESSAGES_PER_TRIGGER
    return KafkaSource(
        args.bootstrap_servers, topic, limit, extra_options=dict(args.kafka_option)
    )


def _build_kafka_outputs(spark: SparkSession, args: Namespace) -> KafkaOutputs:
    topics = (args.valid_topic, args.dlq_topic)
    return KafkaOutputs(spark, args.bootstrap_servers, *topics, dict(args.kafka_option))


def _read_live_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.bootstrap_servers:
        return _build_kafka_source(args, args.topic).stream(spark)
    return with_wall_clock(stream_archived_messages(spark, args.inbox, args.max_files))


def _stage_replay(spark: SparkSession, args: Namespace) -> Playback:
    replay = Replay(
        max_rows_per_trigger=args.max_messages, period_seconds=args.batch_seconds
    )
    return replay.stage(read_messages(spark, args.archive), f"{args.work_dir}/replay")


def _replay_archive(
    job: StreamJob, playback: Playback, trigger_seconds: float | None, stop_event: Event
) -> None:
    job.replay(map(observe_arrivals, playback), stop_event, trigger_seconds or 0)
    if trigger_seconds is not None:
        stop_event.wait()


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job_type = STREAM_JOBS[args.job]
    make_job = partial(job_type, spark, args.work_dir, _policy(args))
    if args.output:
        if not issubclass(job_type, RoutingJob):
            raise SystemExit(
                f"the {args.job} job takes no --output; it writes to its work folder"
            )
        return make_job(outputs=FileRoutingSink(Folder(spark, args.output)))
    if args.bootstrap_servers and issubclass(
        job_type, (RoutingJob, IndependentOutputsJob)
    ):
        return make_job(outputs=_build_kafka_outputs(spark, args))
    if job_type in (AmountAlertJob, ModelScoringJob) and not args.learned:
        raise SystemExit(f"the {args.job} job needs --learned")
    if job_type is AmountAlertJob:
        return make_job(baselines=spark.read.parquet(f"{args.learned}/baselines"))
    if job_type is ModelScoringJob:
        return make_job(model_path=f"{args.learned}/model")
    return make_job()


def stream(args: Namespace) -> int:
    """Run a streaming job, by default the one that validates, routes and reports.

    The job resumes from its checkpoint, shuts down gracefully on SIGINT or SIGTERM, and exits with status 1 on failure.
    """
    spark = _create_session(args)
    job = _build_stream_job(spark, args)
    playback = _stage_replay(spark, args) if args.archive else None
    if args.keep_details:
        if not isinstance(job, TransactionJob):
            raise SystemExit(f"the {args.job} job has no detail lines to keep")
        job.keeps_details = True
    if playback and isinstance(job, StateMetricsJob):
        job.waiting = playback.backlog
    with (
        ProgressRecorder(spark, args.work_dir)
        if args.record_progress
        else nullcontext()
    ) as recorder:
        if recorder and isinstance(job, MicroBatchJob):
            recorder.watch(job, playback.backlog if playback else None)
        if playback:
            return serve(
                partial(_replay_archive, job, playback, _get_trigger_seconds(args))
            )
        return job.start(
            observe_arrivals(_read_live_stream(spark, args)), _get_trigger_seconds(args)
        ).serve()


def ingest(args: Namespace) -> int:
    """Validate JSON Lines files as they arrive in a directory and quarantine malformed records."""
    spark = _create_session(args)
    job = FolderIngestJob(spark, args.work_dir, _policy(args))
    lines = stream_json_lines(spark, args.inbox, args.max_files)
    return job.start(lines, _get_trigger_seconds(args)).serve()


def archive(args: Namespace) -> int:
    """Incrementally archive the raw messages of the input, valid and dead-letter topics, partitioned by date."""
    spark = _create_session(args)
    topic_names = (args.topic, args.valid_topic, args.dlq_topic)
    if args.data:
        paths = [table_path(args.data, table) for table in TOPIC_TABLES.values()]
        streams = [
            stream_archived_messages(spark, path, args.max_files) for path in paths
        ]
    else:
        streams = [
            _build_kafka_source(args, name).stream(spark) for name in topic_names
        ]
    job = TopicArchiveJob(spark, args.work_dir)
    return job.start(
        with_topic_names(dict(zip(topic_names, streams))), _get_trigger_seconds(args)
    ).serve()


def restamp(args: Namespace) -> None:
    """Copy archived input with timestamps rebased to a new start time, so wall-clock jobs do not reject it as late."""
    rebase_log_timestamps(
        read_messages(_create_session(args), args.input), args.output, args.start
    )


def run_backfill(args: Namespace) -> None:
    """Route archived input messages into date partitions, overwriting only the dates that the run covers."""
    messages = read_messages(_create_session(args), args.input)
    backfill(messages, args.output, args.first_date, args.last_date, _policy(args))


def reprocess(args: Namespace) -> None:
    """Apply manual fixes to dead letters and idempotently release those that now pass validation."""
    spark = _create_session(args)
    if args.bootstrap_servers:
        sink = _build_kafka_outputs(spark, args)
        reprocess_fn = partial(
            republish_letters,
            LiveTopic(sink, sink.valid_topic),
            sink.read_topic(sink.dlq_topic),
        )
    elif args.continue_topic:
        valid, dlq = read_output_topics(spark, args.data)
        reprocess_fn = partial(
            republish_letters,
            ArchivedTopic(valid, Folder(spark, args.continue_topic)),
            dlq,
        )
    else:
        reprocess_fn = partial(reprocess_letters, *read_output_topics(spark, args.data))
    results = reprocess_fn(
        read_table(spark, args.data, "dlq_fixes"), args.output, _policy(args)
    )
    results.groupBy("is_recovered", "new_reason").count().orderBy("new_reason").show(
        truncate=False
    )


def take_over_group(args: Namespace) -> None:
    """Route the archived messages that a stopped consumer group has not committed, and record its new offsets."""
    spark = _create_session(args)
    messages, commits = (
        read_table(spark, args.data, name)
        for name in ("txn_messages", "consumer_commits")
    )
    routed = take_over(messages, commits, args.group, args.work_dir, _policy(args))
    routed.groupBy("route").count().orderBy("route").show()


def merge(args: Namespace) -> None:
    """Merge the valid topic into a deduplicated payments table. The first run seeds it from the payment history."""
    spark = _create_session(args)
    history, valid = (
        read_table(spark, args.data, name) for name in ("txn_history", "valid_messages")
    )
    merge_payments(history, valid, args.output).groupBy("merge_action").count().orderBy(
        "merge_action"
    ).show()


def learn(args: Namespace) -> None:
    """Compute user baselines and train the anomaly model for the scoring streams, and log the model's accuracy."""
    spark = _create_session(args)
    history, reviews = (
        read_table(spark, args.data, name) for name in ("txn_history", "amount_reviews")
    )
    compute_user_baselines(stored_payments(history, "user_id")).write.parquet(
        f"{args.output}/baselines"
    )
    train_and_evaluate(history, reviews, f"{args.output}/model")


def inspect_topics(args: Namespace) -> None:
    """Show the first messages, or the message counts, of the input, valid and dead-letter topics."""
    spark = _create_session(args)
    if args.data:
        topics = read_topics(spark, args.data)
    else:
        topic_names = (args.topic, args.valid_topic, args.dlq_topic)
        limit = DEFAULT_PEEK_COUNT if args.view == "peek" else None
        topics = {
            name: _build_kafka_source(args, name).read(spark, limit)
            for name in topic_names
        }
    if args.view == "peek":
        result = peek(topics).orderBy("topic", "message_number")
    else:
        result = count_messages(topics).orderBy("topic", "kafka_partition")
    result.show(_MAX_DISPLAY_ROWS, truncate=False)


def publish(args: Namespace) -> None:
    """Publish historical payments to the input topic, keyed by user, simulating the original producers."""
    spark = _create_session(args)
    messages = as_input_messages(
        spark.read.schema(TABLE_SCHEMAS["txn_history"]).parquet(args.input)
    )
    _build_kafka_outputs(spark, args).publish(
        messages.select(lit(args.topic).alias("topic"), "key", "value")
    )


def run(args: Namespace) -> None:
    """Run a job or report with default settings on the tables in a data directory."""
    result = CATALOG[args.name](_create_session(args), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def list_jobs(_: Namespace) -> None:
    """List the jobs available to `stream` and `run`."""
    for title, jobs in (
        ("txnsieve stream --job JOB", STREAM_JOBS),
        ("txnsieve run NAME", CATALOG),
    ):
        print(title)
        for name, job in jobs.items():
            print(f"  {name:<31}{summary(job)}")

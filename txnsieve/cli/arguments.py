"""CLI subcommand and option definitions."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from txnsieve import config
from txnsieve.catalog import CATALOG, STREAM_JOBS, summary
from txnsieve.cli import commands
from txnsieve.config import DEFAULT_POLICY
from txnsieve.sources.files import FILES_PER_TRIGGER
from txnsieve.streaming.archiving import ARCHIVE_MESSAGES_PER_TRIGGER


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value


def _add_session_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("Spark and logging").add_argument
    add(
        "--master",
        help="the cluster to run on; by default the one given to spark-submit",
    )
    add(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    add(
        "--log-level",
        choices=["DEBUG", "INFO", "WARNING"],
        default="INFO",
        help="DEBUG shows single messages",
    )


def _add_policy_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("rule limits").add_argument
    numeric_options = {
        "min_amount": (float, "smallest acceptable amount"),
        "max_amount": (float, "largest acceptable amount"),
        "lateness_seconds": (int, "how far an event may lie behind the clock"),
        "window_seconds": (int, "length of the event-time windows"),
        "batch_seconds": (int, "length of a batch of archived messages"),
    }
    for name, (arg_type, help_text) in numeric_options.items():
        default = getattr(DEFAULT_POLICY, name)
        add(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            default=default,
            metavar="N",
            help=f"{help_text} ({default:,})",
        )
    add(
        "--sources",
        nargs="+",
        default=DEFAULT_POLICY.sources,
        help="acceptable sources %(default)s",
    )
    add(
        "--require-source",
        action="store_true",
        help="reject payments that name no source",
    )
    add(
        "--ignore-rejected-copies",
        dest="rejected_copies_block",
        action="store_false",
        help="do not let a rejected message make a later, good copy a duplicate",
    )


def _add_broker_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("broker").add_argument
    add("--topic", default=config.INPUT_TOPIC, help="the input topic (%(default)s)")
    add(
        "--valid-topic",
        default=config.VALID_TOPIC,
        help="the topic of accepted events (%(default)s)",
    )
    add(
        "--dlq-topic",
        default=config.DLQ_TOPIC,
        help="the dead-letter topic (%(default)s)",
    )
    add(
        "--kafka-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a connector option",
    )


def _add_service_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--work-dir",
        required=True,
        help="shared folder for checkpoints, state and outputs; reuse it to restart",
    )
    add(
        "--trigger-seconds",
        type=float,
        default=config.TRIGGER_SECONDS,
        help="time between triggers (%(default)s)",
    )
    add(
        "--until-done",
        action="store_true",
        help="work off the available input without pausing, then end",
    )
    add(
        "--max-files",
        type=int,
        default=FILES_PER_TRIGGER,
        help="limit per trigger for an inbox (%(default)s)",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    add_source = parser.add_mutually_exclusive_group(required=True).add_argument
    add_source(
        "--bootstrap-servers",
        help="read the live topic, timed by the wall clock, and write to the output topics",
    )
    add_source(
        "--inbox",
        help="read Parquet files of messages as they appear in this folder, timed by the wall clock",
    )
    add_source(
        "--archive",
        help="replay this Parquet table of messages in order, timed by their arrival",
    )
    add = parser.add_argument
    add(
        "--job",
        choices=STREAM_JOBS,
        default="validate",
        metavar="JOB",
        help="see `list` (%(default)s)",
    )
    add(
        "--max-messages",
        type=int,
        help=f"limit per trigger for a broker ({config.MESSAGES_PER_TRIGGER}) or archive",
    )
    add(
        "--output",
        help="write the valid and dead-letter outputs to this folder instead",
    )
    add(
        "--learned",
        help="for amount-alerts and model-scoring: the output folder of `learn`",
    )
    add(
        "--record-progress",
        action="store_true",
        help="store the metrics of each trigger in the work folder",
    )
    add(
        "--keep-details",
        action="store_true",
        help="store a report line for every message in the work folder",
    )


def _add_ingest_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbox", required=True, help="the folder in which JSON-lines files appear"
    )


def _add_archive_options(parser: ArgumentParser) -> None:
    add_source = parser.add_mutually_exclusive_group(required=True).add_argument
    add_source("--bootstrap-servers", help="read the live topics")
    add_source(
        "--data",
        help="read the files of the three topics as they appear in this data folder",
    )
    add = parser.add_argument
    add(
        "--max-messages",
        type=int,
        default=ARCHIVE_MESSAGES_PER_TRIGGER,
        help="limit per trigger and topic (%(default)s)",
    )


def _add_restamp_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--input", required=True, help="Parquet table of archived input messages")
    add("--output", required=True, help="new Parquet table for the moved messages")
    add(
        "--start",
        type=datetime.fromisoformat,
        help="ISO 8601 time of the first arrival, UTC without a zone (now)",
    )


def _add_backfill_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--input", required=True, help="Parquet table of archived input messages")
    add("--output", required=True, help="folder for the routed events")
    add(
        "--first-date",
        type=date.fromisoformat,
        help="first UTC arrival date to process, as YYYY-MM-DD",
    )
    add("--last-date", type=date.fromisoformat, help="last UTC arrival date to process")
    add(
        "--duplicates-across-batches",
        action="store_true",
        help="look for repeats in the whole input",
    )


def _add_reprocess_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="data folder with both output topics and the fixes",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for released and failed letters; reuse it every run",
    )
    add_target = parser.add_mutually_exclusive_group().add_argument
    add_target(
        "--bootstrap-servers",
        help="read the live topics instead, and release to the valid topic",
    )
    add_target(
        "--continue-topic",
        metavar="FOLDER",
        help="release as further messages of the archived valid topic, here",
    )


def _add_take_over_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="data folder with the input topic and the consumers' commits",
    )
    parser.add_argument("--group", required=True, help="the stopped consumer group")
    parser.add_argument(
        "--work-dir",
        required=True,
        help="shared folder for the outputs and the new positions",
    )


def _add_merge_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="data folder with the valid topic and the stored payments",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the table and its quarantine; reuse it every run",
    )


def _add_learn_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="data folder with the stored payments and the verdicts on them",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the baselines and the model"
    )


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=CATALOG, metavar="NAME", help="see `list`")
    parser.add_argument("--data", required=True, help="the data folder")
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet table instead of showing it",
    )


def _add_inspect_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "view",
        choices=["peek", "counts"],
        help="the first messages, or the sizes of the partitions",
    )
    add_source = parser.add_mutually_exclusive_group(required=True).add_argument
    add_source("--bootstrap-servers", help="look at the live topics")
    add_source("--data", help="look at the archived topics in this data folder")


def _add_publish_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="Parquet table of stored payments"
    )
    parser.add_argument(
        "--bootstrap-servers", required=True, help="the broker to send them to"
    )


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command line. The result's `command` attribute is the subcommand handler."""
    parser = ArgumentParser(
        prog="txnsieve", description="Validate, route and summarise payment messages."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *option_sets: Callable[[ArgumentParser], None]
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=summary(command), description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in (*option_sets, _add_session_options):
            add_options(subparser)

    add_command(
        "stream",
        commands.stream,
        _add_stream_options,
        _add_service_options,
        _add_broker_options,
        _add_policy_options,
    )
    add_command(
        "ingest",
        commands.ingest,
        _add_ingest_options,
        _add_service_options,
        _add_policy_options,
    )
    add_command(
        "archive",
        commands.archive,
        _add_archive_options,
        _add_service_options,
        _add_broker_options,
    )
    add_command("restamp", commands.restamp, _add_restamp_options)
    add_command(
        "backfill", commands.run_backfill, _add_backfill_options, _add_policy_options
    )
    add_command(
        "reprocess",
        commands.reprocess,
        _add_reprocess_options,
        _add_broker_options,
        _add_policy_options,
    )
    add_command(
        "take-over",
        commands.take_over_group,
        _add_take_over_options,
        _add_policy_options,
    )
    add_command("merge", commands.merge, _add_merge_options)
    add_command("learn", commands.learn, _add_learn_options)
    add_command(
        "inspect", commands.inspect_topics, _add_inspect_options, _add_broker_options
    )
    add_command("publish", commands.publish, _add_publish_options, _add_broker_options)
    add_command("run", commands.run, _add_run_options)
    add_command("list", commands.list_jobs)
    return parser.parse_args(argv)

"""Batch backfill of the retained input log, with the same validation results as the streaming job."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from txnsieve.config import DEFAULT_POLICY, Policy
from txnsieve.functions.labels import outcome_label
from txnsieve.functions.times import DAY, utc_date
from txnsieve.operators.classification import classify
from txnsieve.schemas import SINK_FIELDS, to_ddl
from txnsieve.sinks.dated import DatePartitionedTable
from txnsieve.sources.tables import read_payloads, read_table
from txnsieve.workspace import Folder, new_run_path

_ROUTED_SCHEMA = f"{to_ddl(SINK_FIELDS)}, arrival_date date, route string"


class IncompleteBackfillError(RuntimeError):
    """Raised when a date's valid and dead-letter row counts do not add up to its input count."""


def _arrived_between(first_date: date | None, last_date: date | None) -> Column:
    """Build an inclusive date filter directly on `kafka_timestamp`, so predicate pushdown can skip other days."""
    arrival = col("kafka_timestamp")
    condition = lit(True)
    if first_date:
        condition &= arrival >= datetime.combine(first_date, time(), UTC)
    if last_date:
        condition &= arrival < datetime.combine(
            last_date + timedelta(days=1), time(), UTC
        )
    return condition


def backfill(
    messages: DataFrame,
    path: str,
    first_date: date | None = None,
    last_date: date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Classify messages in an inclusive range of UTC arrival dates and write them to `arrival_date=/route=` partitions.

    Only the dates covered by the run are overwritten. Returns the full table at `path` after the write.
    """
    in_range = _arrived_between(first_date, last_date)
    arrival_date = utc_date("kafka_timestamp").alias("arrival_date")
    dates_are_independent = (
        DAY % policy.batch_seconds == 0 and not policy.duplicates_across_batches
    )
    routed = classify(
        messages.filter(in_range) if dates_are_independent else messages, policy
    ).filter(in_range)
    table = DatePartitionedTable(
        Folder(messages.sparkSession, path),
        _ROUTED_SCHEMA,
        "arrival_date",
        then_by=["route"],
    )
    table.replace_dates(routed.select("*", arrival_date), regroup=False)

    expected_counts = messages.filter(in_range).groupBy(arrival_date).count()
    backfilled = table.read().filter(
        col("arrival_date").between(
            str(first_date or date.min), str(last_date or date.max)
        )
    )
    mismatch = expected_counts.subtract(
        backfilled.groupBy("arrival_date").count()
    ).first()
    if mismatch:
        raise IncompleteBackfillError(
            f"{path} does not hold the {mismatch['count']} messages of {mismatch.arrival_date}"
        )
    return table.read()


def transaction_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full log, rerun its latest date, and count the stored rows per date and outcome."""
    messages = read_payloads(spark, data_dir)
    path = new_run_path(spark, "backfill")
    backfill(messages, path)
    (latest_date,) = (
        read_table(spark, data_dir, "txn_messages")
        .agg(utc_date(F.max("kafka_timestamp")))
        .first()
    )
    stored = backfill(messages, path, first_date=latest_date, last_date=latest_date)
    return stored.groupBy(
        "arrival_date", outcome_label().alias("outcome"), "route"
    ).agg(
        count("*").alias("message_count"),
        count_distinct("user_id").alias("user_count"),
        F.sum(when(col("is_valid"), col("amount"))).alias("total_amount"),
    )

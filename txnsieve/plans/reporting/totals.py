"""Window totals of accepted payments, and their restatement once all late data has arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, struct, when

from txnsieve.config import DEFAULT_POLICY, Policy
from txnsieve.functions.times import utc_date
from txnsieve.operators.classification import (
    PROCESSING_ORDER,
    accepted_events,
    aggregate_duplicate_groups,
    screen,
)
from txnsieve.operators.windows import (
    build_window_report_lines,
    tumbling_totals,
    with_running_totals,
)
from txnsieve.schemas import PAYMENT_KEYS
from txnsieve.sinks.dated import DatePartitionedTable
from txnsieve.sources.tables import read_payloads
from txnsieve.workspace import Folder, materialize, new_run_path

_WINDOW_TABLE_SCHEMA = "window_start timestamp, window_end timestamp, trx_count bigint, total_amount double, window_date date"


def window_totals(messages: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the count and total amount of valid events per window across all batches."""
    return tumbling_totals(accepted_events(screen(messages, policy), policy), policy)


def rebuild_window_report(
    messages: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rebuild the window report lines that the streaming job would produce for these messages."""
    batch_totals = tumbling_totals(
        accepted_events(screen(messages, policy), policy), policy, by=["batch_time"]
    )
    return build_window_report_lines(materialize(batch_totals), policy)


def audit_windows(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reconcile each window's published totals with the correct totals (`trx_count` and `total_amount`).

    Correct totals use the first well-formed record of each payment, regardless of lateness or earlier rejected records.
    """
    first_well_formed = F.min(
        when(isnull("field_error"), struct(*PROCESSING_ORDER, "amount"))
    )
    groups = aggregate_duplicate_groups(
        events.filter(isnotnull("event_time")),
        policy,
        ["amount"],
        correct=first_well_formed,
    )
    # If a group's first message is valid, it is also the group's first well-formed message.
    first_record = F.min(struct("correct", "is_valid"))
    payments = (
        groups.filter(isnotnull("correct"))
        .groupBy(*PAYMENT_KEYS)
        .agg(
            first_record["correct"]["amount"].alias("amount"),
            first_record["is_valid"].alias("was_published"),
            count_if("is_valid").alias("published_count"),
            F.sum(when(col("is_valid"), col("amount")).otherwise(0.0)).alias(
                "published_amount"
            ),
        )
    )
    return tumbling_totals(
        payments,
        policy,
        published_count=F.sum("published_count"),
        published_amount=F.sum("published_amount"),
        added_count=count_if(~col("was_published")),
        removed_count=F.sum("published_count") - count_if("was_published"),
    )


def restate_windows(
    events: DataFrame, path: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Write the published window totals to `path`, then upsert and return the corrections."""
    audit = materialize(
        audit_windows(events, policy).withColumn(
            "window_date", utc_date("window_start")
        )
    )
    table = DatePartitionedTable(
        Folder(events.sparkSession, path), _WINDOW_TABLE_SCHEMA, "window_date"
    )
    published_columns = {
        "trx_count": col("published_count"),
        "total_amount": col("published_amount"),
    }
    table.replace_dates(
        audit.filter("published_count > 0").withColumns(published_columns)
    )
    corrections = audit.filter("added_count > 0 OR removed_count > 0")
    table.upsert(corrections, ["window_start"])

    restated = table.read().select(
        "window_start",
        col("trx_count").alias("restated_count"),
        col("total_amount").alias("restated_amount"),
    )
    changes = corrections.select(
        "window_start",
        "published_count",
        "published_amount",
        "added_count",
        "removed_count",
    )
    return changes.join(restated, "window_start")


def window_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid payments per event-time minute, sorted by window, with running and grand totals."""
    return with_running_totals(
        materialize(window_totals(read_payloads(spark, data_dir)))
    ).orderBy("window_start")


def batch_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each batch's contribution to every one-minute window, with running totals, without a streaming query."""
    return rebuild_window_report(read_payloads(spark, data_dir))


def late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published windows that change after adding late or wrongly deduplicated payments and removing resends."""
    return restate_windows(
        screen(read_payloads(spark, data_dir)), new_run_path(spark, "restated-windows")
    )

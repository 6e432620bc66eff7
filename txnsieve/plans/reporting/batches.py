"""Per-batch summaries and message-level detail reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    rpad,
    when,
)

from txnsieve.config import DEFAULT_POLICY, LATE_EVENT, Policy
from txnsieve.functions.checks import amount_in_range
from txnsieve.functions.labels import (
    format_amount_cell,
    outcome_label,
    format_text_cell,
)
from txnsieve.functions.times import HOUR, period_number
from txnsieve.operators.classification import (
    classify,
    aggregate_duplicate_groups,
    screen,
    aggregate_validation_results,
)
from txnsieve.operators.routing import with_route
from txnsieve.operators.running import with_running_aggregates, total
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sources.tables import read_payloads
from txnsieve.workspace import materialize

# Column widths of the detail report, in code points.
_COLUMN_WIDTHS = {
    "user_text": 12,
    "amount_text": 12,
    "source_text": 10,
    "valid_text": 10,
    "reason_text": 25,
}


def summarize_batches(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count screened events per batch. Batch IDs start at 0; empty triggers are not assigned an ID."""
    groups = aggregate_duplicate_groups(
        events,
        policy,
        copies=count("*"),
        clean_copies=count_if(isnull("error_reason")),
        late_copies=count_if(col("error_reason") == LATE_EVENT),
    )
    valid_count = count_if("is_valid")
    valid_window = when(
        col("is_valid"), period_number("event_time", policy.window_seconds)
    )
    counts = groups.groupBy("batch_time").agg(
        F.sum("copies").alias("total_count"),
        valid_count.alias("valid_count"),
        (F.sum("copies") - valid_count).alias("invalid_count"),
        F.sum("late_copies").alias("late_count"),
        (F.sum("clean_copies") - valid_count).alias("duplicate_count"),
        count_distinct(valid_window).alias("window_count"),
    )
    return assign_batch_ids(materialize(counts))


def assign_batch_ids(batches: DataFrame, first: int = 0) -> DataFrame:
    """Prepend a sequential `batch_id` starting at `first`. `batches` must have one row per `batch_time` and is read twice."""
    block = period_number("batch_time", HOUR)
    numbered = with_running_aggregates(
        batches, order=["batch_time"], block=block, before={"earlier": total(lit(1))}
    )
    return numbered.select((col("earlier") + first).alias("batch_id"), *batches.columns)


def count_outcomes(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the count, share and total in-range amount of screened events per route and outcome."""
    validation_totals = aggregate_validation_results(
        events, policy, money=when(amount_in_range(policy), col("amount"))
    )
    by_outcome = with_route(validation_totals).groupBy(
        "route", outcome_label().alias("outcome")
    )
    outcomes = by_outcome.agg(
        F.sum("messages").alias("message_count"), F.sum("money").alias("total_amount")
    )
    # A single-partition window is safe because there are only nine outcomes.
    total_messages = F.sum("message_count").over(Window.partitionBy())
    return outcomes.withColumn("message_share", col("message_count") / total_messages)


def build_detail_lines(classified: DataFrame) -> DataFrame:
    """Format the cells of the per-message report. Cells are never null."""
    is_valid = col("is_valid")
    return classified.select(
        *POSITION_COLUMNS,
        "batch_time",
        when(is_valid, "\N{WHITE HEAVY CHECK MARK}")
        .otherwise("\N{CROSS MARK}")
        .alias("status_mark"),
        format_text_cell("user_id", _COLUMN_WIDTHS["user_text"], "NULL").alias(
            "user_text"
        ),
        format_amount_cell(col("amount")).alias("amount_text"),
        format_text_cell("source", _COLUMN_WIDTHS["source_text"], "NULL").alias(
            "source_text"
        ),
        when(is_valid, "True").otherwise("False").alias("valid_text"),
        format_text_cell("error_reason", _COLUMN_WIDTHS["reason_text"], "-").alias(
            "reason_text"
        ),
    )


def report_line() -> Column:
    """Format `build_detail_lines` cells as an indented, padded line. The amount is right-aligned and never truncated."""
    cells = {name: rpad(name, width, " ") for name, width in _COLUMN_WIDTHS.items()}
    amount_width = greatest(length("amount_text"), lit(_COLUMN_WIDTHS["amount_text"]))
    cells["amount_text"] = lpad("amount_text", amount_width, " ")
    return concat(lit("  "), concat_ws(" ", "status_mark", *cells.values()))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, valid and rejected message counts for each batch of the input topic."""
    return summarize_batches(screen(read_payloads(spark, data_dir)))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message counts and amounts for accepted input and for each rejection reason."""
    return count_outcomes(screen(read_payloads(spark, data_dir)))


def batch_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-batch detail report, with one line per input message."""
    return build_detail_lines(classify(read_payloads(spark, data_dir)))

"""Incident detection for periods in which most input messages were rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    when,
)

from txnsieve.config import MISSING_USER_ID
from txnsieve.functions.times import DAY, MINUTE, floor_div, period_number
from txnsieve.operators.classification import screen, aggregate_validation_results
from txnsieve.operators.lookup import LookupTable
from txnsieve.operators.running import with_running_aggregates, total
from txnsieve.sources.tables import read_payloads
from txnsieve.workspace import materialize


def _find_incident_minutes(
    counts: DataFrame, min_messages: int, max_reject_share: float
) -> DataFrame:
    """Assign `incident` IDs to minutes that breach the thresholds. Minute minus rank is constant for consecutive minutes."""
    minute_counts = counts.groupBy("minute").agg(
        F.sum("count").alias("message_count"),
        F.sum(when(isnotnull("error_reason"), col("count"))).alias("rejected_count"),
    )
    message_count = col("message_count")
    breaches = minute_counts.filter(
        (message_count >= min_messages)
        & (col("rejected_count") > message_count * max_reject_share)
    )
    day = floor_div(col("minute"), DAY // MINUTE)
    ranked = with_running_aggregates(
        breaches.select("minute"),
        order=["minute"],
        block=day,
        before={"rank": total(lit(1))},
    )
    return ranked.select("minute", (col("minute") - col("rank")).alias("incident"))


def find_incidents(
    events: DataFrame, min_messages: int = 5, max_reject_share: float = 0.5
) -> DataFrame:
    """Find runs of arrival minutes that each reach `min_messages` and exceed `max_reject_share`, with the top error reason.

    `events` must be screened and batched by arrival time, so that duplicates within a batch fall in the same minute.
    """
    affected_user = when(col("error_reason") != MISSING_USER_ID, col("user_id")).alias(
        "user_id"
    )
    minute = period_number("kafka_timestamp", MINUTE).alias("minute")
    grouped_results = aggregate_validation_results(
        events, carry=["kafka_timestamp"]
    ).groupBy(minute, "error_reason", affected_user)
    counts = materialize(grouped_results.agg(F.sum("messages").alias("count")))
    incident_minutes = LookupTable(
        materialize(_find_incident_minutes(counts, min_messages, max_reject_share)),
        ["minute"],
    )
    incident_counts = incident_minutes.join(counts, spread_by=["user_id"])

    incidents = incident_counts.groupBy("incident").agg(
        timestamp_seconds(F.min("minute") * MINUTE).alias("incident_start"),
        timestamp_seconds((F.max("minute") + 1) * MINUTE).alias("incident_end"),
        F.sum("count").alias("message_count"),
        count_distinct("user_id").alias("affected_users"),
    )
    rejections = incident_counts.filter(isnotnull("error_reason"))
    reason_counts = rejections.groupBy("incident", "error_reason").agg(
        F.sum("count").alias("messages")
    )
    rejection_stats = reason_counts.groupBy("incident").agg(
        F.sum("messages").alias("rejected_count"),
        min_by("error_reason", struct(-col("messages"), "error_reason")).alias(
            "top_reason"
        ),
        F.max("messages").alias("top_reason_count"),
    )
    return incidents.join(rejection_stats, "incident").select(
        "incident_start",
        "incident_end",
        "message_count",
        "rejected_count",
        "top_reason",
        "top_reason_count",
        "affected_users",
    )


def reject_rate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods with a rejection rate above 50%, with the top reason and the number of affected users."""
    return find_incidents(screen(read_payloads(spark, data_dir)))

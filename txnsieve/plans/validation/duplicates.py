"""Audits of per-batch deduplication: detected duplicates, missed duplicates and false positives."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from txnsieve.operators.classification import (
    PROCESSING_ORDER,
    aggregate_duplicate_groups,
    screen,
)
from txnsieve.operators.groups import MAX_SMALL_GROUP_ROWS, transform_by_group_size
from txnsieve.operators.running import (
    min_aggregate,
    offset_block,
    with_running_aggregates,
    total,
)
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sources.tables import read_payloads
from txnsieve.workspace import materialize

_DEDUP_KEYS = ("batch_time", "user_id", "timestamp")


def _rank_small_groups(copies: DataFrame) -> DataFrame:
    running_window = (
        Window.partitionBy(*_DEDUP_KEYS)
        .orderBy(*POSITION_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    copy_number = row_number().over(running_window).cast("bigint")
    first_position = first(struct(*POSITION_COLUMNS)).over(running_window)
    return copies.withColumns({"copy_number": copy_number, "first": first_position})


def _rank_large_groups(copies: DataFrame) -> DataFrame:
    # Wrap the keys in a struct so that joins on user and timestamp are null-safe.
    partition_columns = {
        "group": struct(*_DEDUP_KEYS),
        "block": struct("kafka_partition", offset_block()),
    }
    # Set the partition count explicitly: duplicates compress so well that AQE would coalesce them into too few tasks.
    num_partitions = int(copies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = with_running_aggregates(
        copies.withColumns(partition_columns).repartition(
            num_partitions, *partition_columns
        ),
        keys=["group"],
        order=POSITION_COLUMNS,
        block=col("block"),
        through={"copy_number": total(lit(1))},
        overall={"first": min_aggregate(struct(*POSITION_COLUMNS))},
    )
    return ranked.drop(*partition_columns)


def rank_duplicates(
    events: DataFrame, max_gathered: int = MAX_SMALL_GROUP_ROWS
) -> DataFrame:
    """Rank screened events per batch, user and timestamp string, and add the first occurrence's partition and offset."""
    copies = materialize(
        events.select(
            *POSITION_COLUMNS, *_DEDUP_KEYS, isnull("error_reason").alias("is_clean")
        )
    )
    ranked = transform_by_group_size(
        copies, _DEDUP_KEYS, _rank_small_groups, _rank_large_groups, max_gathered
    )
    return ranked.select(
        *POSITION_COLUMNS,
        "batch_time",
        "copy_number",
        col("first.kafka_partition").alias("first_partition"),
        col("first.kafka_offset").alias("first_offset"),
        (col("is_clean") & (col("copy_number") > 1)).alias("is_duplicate_event"),
    )


def find_payments_lost_to_dedup(events: DataFrame) -> DataFrame:
    """Find payments never accepted because an otherwise valid record was treated as a duplicate of a rejected one."""
    first_clean = F.min(
        when(isnull("error_reason"), struct(*POSITION_COLUMNS, "amount"))
    )
    groups = aggregate_duplicate_groups(
        events.filter(isnotnull("event_time")),
        carry=["timestamp"],
        copies=count("*"),
        first_clean=first_clean,
    )
    is_false_duplicate = ~col("is_valid") & isnotnull("first_clean")
    dropped_record = struct(
        "batch_time", "first_clean", col("error_reason").alias("blocking_reason")
    )
    payments = groups.groupBy("user_id", "timestamp").agg(
        F.min(when(is_false_duplicate, dropped_record)).alias("loss"),
        bool_or("is_valid").alias("was_accepted"),
        F.sum("copies").alias("copies"),
    )
    lost_payments = payments.filter(isnotnull("loss") & ~col("was_accepted"))
    return lost_payments.select(
        "user_id", "timestamp", "loss.first_clean.*", "loss.blocking_reason", "copies"
    )


def find_resent_payments(events: DataFrame) -> DataFrame:
    """Find payments with multiple well-formed records anywhere in the log and compute the overcounted amount."""
    is_well_formed = isnull("field_error")
    amount = when(is_well_formed, col("amount"))
    source = when(is_well_formed, struct("source"))
    batch_groups = aggregate_duplicate_groups(
        events.filter(isnotnull("event_time")),
        carry=["timestamp", "amount"],
        copies=count_if(is_well_formed),
        first_sent=F.min(when(is_well_formed, struct(*PROCESSING_ORDER, "amount"))),
        min_amount=F.min(amount),
        max_amount=F.max(amount),
        min_source=F.min(source),
        max_source=F.max(source),
    ).filter("copies > 0")
    accepted = when(col("is_valid"), struct("batch_time", "amount"))
    payments = batch_groups.groupBy("user_id", "timestamp").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("batch_count"),
        (unix_seconds(F.max("batch_time")) - unix_seconds(F.min("batch_time"))).alias(
            "span_seconds"
        ),
        F.min("first_sent")["amount"].alias("first_amount"),
        (F.min("min_amount") != F.max("max_amount")).alias("amounts_differ"),
        (F.min("min_source") != F.max("max_source")).alias("sources_differ"),
        count_if("is_valid").alias("accepted_copies"),
        zeroifnull(F.sum(accepted["amount"]) - F.min(accepted)["amount"]).alias(
            "overcounted_amount"
        ),
    )
    return payments.filter("copies > 1")


def flag_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input message's rank among its in-batch duplicates and the first occurrence's partition and offset."""
    return rank_duplicates(screen(read_payloads(spark, data_dir)))


def shadowed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report otherwise valid payments that were dropped as duplicates of a rejected message."""
    return find_payments_lost_to_dedup(screen(read_payloads(spark, data_dir)))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments sent more than once and the amount overcounted due to cross-batch duplicates."""
    return find_resent_payments(screen(read_payloads(spark, data_dir)))

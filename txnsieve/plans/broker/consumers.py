"""Current and historical consumer group lag, and messages lost to topic retention.

These reports avoid joining every message to every consumer group. They pre-aggregate messages into
offset blocks and fall back to individual messages only where the block aggregates are inconclusive.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    raise_error,
    row_number,
    size,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from txnsieve.functions.times import HOUR, MINUTE, add_seconds, period_number
from txnsieve.operators.lookup import LookupTable
from txnsieve.operators.ranking import with_range_blocks
from txnsieve.operators.running import (
    max_aggregate,
    offset_block,
    with_running_aggregates,
)
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sources.tables import read_table
from txnsieve.workspace import materialize

CONSUMER_PARTITION_KEYS = ["consumer_group", "kafka_partition"]
_BLOCK_KEYS = ["kafka_partition", "block"]

# Well above the number of partitions a broker supports per topic; this many partition IDs take 4 MB.
MAX_PARTITIONS = 1_000_000

# Maximum number of commit timestamps collected into one array per partition and minute.
LISTED_COMMITS = 128


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, breaking ties by highest offset."""
    latest = F.max(struct("committed_at", "committed_offset")).alias("latest")
    return (
        commits.groupBy(*CONSUMER_PARTITION_KEYS)
        .agg(latest)
        .select(
            *CONSUMER_PARTITION_KEYS, "latest.committed_offset", "latest.committed_at"
        )
    )


def _get_consumer_partitions(commits: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return every (consumer group, partition) pair, including pairs with no commits."""
    partition_ids = collect_set("kafka_partition")
    checked_ids = when(
        size(partition_ids) > MAX_PARTITIONS, raise_error("too many partitions")
    ).otherwise(partition_ids)
    groups = (
        commits.select("consumer_group")
        .distinct()
        .withColumn("partitions", blocks.agg(checked_ids).scalar())
    )
    return groups.select(
        "consumer_group", explode("partitions").alias("kafka_partition")
    )


def compute_current_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the offset lag, pending message count and oldest pending timestamp per group and partition."""
    log = messages.select(
        *POSITION_COLUMNS, "kafka_timestamp", offset_block().alias("block")
    )
    backlog_aggs = [
        count("*").alias("messages"),
        F.min("kafka_timestamp").alias("oldest"),
    ]
    offset_aggs = [
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    ]
    blocks = materialize(log.groupBy(*_BLOCK_KEYS).agg(*backlog_aggs, *offset_aggs))
    partitions = blocks.groupBy("kafka_partition").agg(
        F.min("first_offset").alias("first_offset"),
        (F.max("last_offset") + 1).alias("end_offset"),
    )
    latest_commits = _get_consumer_partitions(commits, blocks).join(
        get_latest_commits(commits), CONSUMER_PARTITION_KEYS, "left"
    )
    position = coalesce("committed_offset", "first_offset")
    consumers = materialize(
        latest_commits.join(partitions, "kafka_partition").withColumn(
            "position", position
        )
    )

    positions = consumers.select(*CONSUMER_PARTITION_KEYS, "position")
    later_blocks = LookupTable(positions, ["kafka_partition"]).join(
        blocks, spread_by=["block"]
    )
    later_blocks = later_blocks.filter(col("block") > offset_block("position")).select(
        *CONSUMER_PARTITION_KEYS, "messages", "oldest"
    )
    current_block = LookupTable(
        positions.withColumn("block", offset_block("position")), _BLOCK_KEYS
    ).join(log)
    current_block = (
        current_block.filter("kafka_offset >= position")
        .groupBy(*CONSUMER_PARTITION_KEYS)
        .agg(*backlog_aggs)
    )
    pending = (
        later_blocks.union(current_block)
        .groupBy(*CONSUMER_PARTITION_KEYS)
        .agg(
            F.sum("messages").alias("pending"),
            F.min("oldest").alias("oldest_pending_at"),
        )
    )
    return consumers.join(pending, CONSUMER_PARTITION_KEYS, "left").select(
        *CONSUMER_PARTITION_KEYS,
        "committed_offset",
        "committed_at",
        "end_offset",
        greatest(col("end_offset") - col("position"), lit(0)).alias("offset_lag"),
        zeroifnull("pending").alias("pending_messages"),
        "oldest_pending_at",
    )


def _align_offsets_to_commit_times(
    commit_times: DataFrame, messages: DataFrame
) -> DataFrame:
    """Align each offset to the first commit at or after its arrival in the same minute, or else to the minute's end.

    This yields roughly one distinct timestamp per commit and per minute, regardless of message volume. If a
    minute reaches `LISTED_COMMITS`, messages after the last collected commit keep their own timestamps.
    """
    keys = ["kafka_partition", "minute"]
    commit_rank = row_number().over(Window.partitionBy(*keys).orderBy("committed_at"))
    ranked_commits = commit_times.withColumn(
        "minute", period_number("committed_at", MINUTE)
    ).withColumn("turn", commit_rank)
    grouped_commits = ranked_commits.filter(col("turn") <= LISTED_COMMITS).groupBy(
        *keys
    )
    commit_lookup = LookupTable(
        materialize(grouped_commits.agg(collect_list("committed_at").alias("times"))),
        keys,
    )

    arrival_time = col("kafka_timestamp")
    log = messages.select(
        *POSITION_COLUMNS,
        arrival_time,
        period_number(arrival_time, MINUTE).alias("minute"),
    )
    aligned_time = coalesce(
        array_min(F.filter("times", lambda commit_time: commit_time >= arrival_time)),
        when(array_size("times") == LISTED_COMMITS, arrival_time),
        timestamp_seconds((col("minute") + 1) * MINUTE),
    )
    return commit_lookup.join(log, "left").select(
        "kafka_partition", aligned_time.alias("committed_at"), "kafka_offset"
    )


def _get_log_end_offsets(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each partition's log end offset at every commit time, using a running maximum as an as-of join."""
    commit_times = commits.select("kafka_partition", "committed_at").distinct()
    offsets_by_time = materialize(
        _align_offsets_to_commit_times(commit_times, messages)
        .unionByName(commit_times, allowMissingColumns=True)
        .groupBy("kafka_partition", "committed_at")
        .agg(
            (F.max("kafka_offset") + 1).alias("next_offset"),
            bool_or(isnull("kafka_offset")).alias("is_commit"),
        )
    )
    timeline = with_running_aggregates(
        offsets_by_time,
        keys=["kafka_partition"],
        order=["committed_at"],
        block=period_number("committed_at", MINUTE),
        through={"end_offset": max_aggregate("next_offset")},
    )
    return timeline.filter("is_commit").select(
        "kafka_partition", "committed_at", "end_offset"
    )


def compute_lag_history(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each distinct commit with its lag and the offset change since the group's previous commit on that partition."""
    order_columns = ["committed_at", "committed_offset"]
    with_previous = with_running_aggregates(
        with_range_blocks(
            commits.distinct(), [*CONSUMER_PARTITION_KEYS, *order_columns]
        ),
        keys=CONSUMER_PARTITION_KEYS,
        order=order_columns,
        block=col("block"),
        before={"previous": max_aggregate(struct(*order_columns))},
    )
    end_offset_lookup = LookupTable(
        materialize(_get_log_end_offsets(commits, messages)),
        ["kafka_partition", "committed_at"],
    )
    offset_change = col("committed_offset") - col("previous.committed_offset")
    return end_offset_lookup.join(
        with_previous, spread_by=["consumer_group", "committed_offset"]
    ).select(
        *CONSUMER_PARTITION_KEYS,
        *order_columns,
        "end_offset",
        greatest(col("end_offset") - col("committed_offset"), lit(0)).alias(
            "offset_lag"
        ),
        offset_change.alias("offset_change"),
        coalesce(offset_change < 0, lit(False)).alias("is_rewind"),
    )


def _check_block_retention(commits: DataFrame, blocks: DataFrame) -> DataFrame:
    """Set `in_time` per group and block: true if all messages were consumed before expiry, false if none, null if inconclusive."""
    consumer_blocks = LookupTable(
        materialize(_get_consumer_partitions(commits, blocks)), ["kafka_partition"]
    ).join(blocks, spread_by=["block"])
    first_commits = commits.groupBy(*CONSUMER_PARTITION_KEYS, "block").agg(
        F.min("committed_at").alias("committed_at")
    )
    block_desc_window = Window.partitionBy(*CONSUMER_PARTITION_KEYS).orderBy(
        desc("block")
    )
    entered_at = F.min("committed_at").over(block_desc_window)
    passed_at = F.min("committed_at").over(
        block_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    in_time = when(passed_at <= col("first_expiry"), True).when(
        entered_at.isNull() | (entered_at > col("last_expiry")), False
    )
    block_results = consumer_blocks.join(
        first_commits, [*CONSUMER_PARTITION_KEYS, "block"], "full"
    ).withColumns({"passed_at": passed_at, "in_time": in_time})
    return block_results.filter(isnotnull("messages"))


def _check_message_retention(
    commits: DataFrame, log: DataFrame, inconclusive_blocks: DataFrame
) -> DataFrame:
    """Set `in_time` (consumed before expiry) for each group and message in the inconclusive blocks."""
    candidates = LookupTable(
        inconclusive_blocks.select(*CONSUMER_PARTITION_KEYS, "block", "passed_at"),
        _BLOCK_KEYS,
    ).join(log)
    # A commit covers only lower offsets, so in descending order it must sort after the message at the same offset.
    offset_desc_window = Window.partitionBy(*CONSUMER_PARTITION_KEYS, "block").orderBy(
        desc("kafka_offset"), isnotnull("committed_at")
    )
    consumed_at = least(F.min("committed_at").over(offset_desc_window), "passed_at")
    messages_and_commits = candidates.unionByName(commits, allowMissingColumns=True)
    return messages_and_commits.withColumn(
        "in_time", (consumed_at <= col("expiry")).eqNullSafe(True)
    ).filter(isnotnull("expiry"))


def compute_retention_losses(
    commits: DataFrame, messages: DataFrame, retention_seconds: int = HOUR
) -> DataFrame:
    """Count the messages consumed in time, lost to retention or still pending, per group and partition.

    A message counts as consumed at the group's earliest commit past its offset. The latest arrival is used as the current time.
    """
    expiry = add_seconds("kafka_timestamp", retention_seconds)
    is_expired = expiry < messages.agg(F.max("kafka_timestamp")).scalar()
    # A block size near sqrt(message count) limits both the message-level checks and the number of blocks.
    block = offset_block(bits=messages.count().bit_length() // 2)
    log = messages.select(
        *POSITION_COLUMNS,
        block.alias("block"),
        expiry.alias("expiry"),
        lit(1).alias("messages"),
        is_expired.cast("int").alias("gone"),
        when(is_expired, col("kafka_offset")).alias("first_gone"),
    )
    blocks = log.groupBy(*_BLOCK_KEYS).agg(
        F.sum("messages").alias("messages"),
        F.sum("gone").alias("gone"),
        F.min("first_gone").alias("first_gone"),
        F.min("expiry").alias("first_expiry"),
        F.max("expiry").alias("last_expiry"),
    )
    first_commits = (
        commits.groupBy(
            *CONSUMER_PARTITION_KEYS, col("committed_offset").alias("kafka_offset")
        )
        .agg(F.min("committed_at").alias("committed_at"))
        .withColumn("block", block)
    )
    block_results = materialize(
        _check_block_retention(first_commits, materialize(blocks))
    )
    message_results = _check_message_retention(
        first_commits, log, block_results.filter(isnull("in_time"))
    )

    result_columns = [
        *CONSUMER_PARTITION_KEYS,
        "in_time",
        "messages",
        "gone",
        "first_gone",
    ]
    in_time = col("in_time")
    results = (
        block_results.filter(in_time.isNotNull())
        .select(*result_columns)
        .union(message_results.select(*result_columns))
    )
    return results.groupBy(*CONSUMER_PARTITION_KEYS).agg(
        F.sum(when(in_time, col("messages")).otherwise(0)).alias("in_time_count"),
        F.sum(when(in_time, 0).otherwise(col("gone"))).alias("expired_count"),
        F.sum(when(in_time, 0).otherwise(col("messages") - col("gone"))).alias(
            "pending_count"
        ),
        F.min(when(~in_time, col("first_gone"))).alias("first_expired_offset"),
    )


def _read_commits_and_messages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "consumer_commits"), read_table(
        spark, data_dir, "txn_messages"
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's current lag on each partition of the input topic."""
    return compute_current_lag(*_read_commits_and_messages(spark, data_dir))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag at every commit and flag offset rewinds."""
    return compute_lag_history(*_read_commits_and_messages(spark, data_dir))


def retention_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the messages each consumer group would lose with one-hour retention on the input topic."""
    return compute_retention_losses(*_read_commits_and_messages(spark, data_dir))

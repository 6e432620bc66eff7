"""What lies in the dead-letter topic. A letter counts once, however often it was delivered."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)

from txnsieve.config import (
    DEFAULT_POLICY,
    DLQ_ROUTE,
    INVALID_SOURCE,
    INVALID_TIMESTAMP_FORMAT,
    Policy,
)
from txnsieve.functions.checks import amount_in_range, is_blank
from txnsieve.functions.labels import dlq_reason_label
from txnsieve.functions.times import DAY, HOUR, floor_time, micros_between
from txnsieve.operators.deliveries import (
    SINK_POSITION,
    decode_output_topics,
    decode_deliveries,
    extract_dlq_raw_json,
    deduplicate_by_origin,
)
from txnsieve.operators.letters import apply_fixes, dead_letters
from txnsieve.operators.lookup import LookupTable
from txnsieve.operators.ranking import exact_median, rank_distinct_values
from txnsieve.schemas import PAYLOAD_FIELDS, POSITION_COLUMNS
from txnsieve.sources.tables import read_output_topics, read_payloads, read_table
from txnsieve.workspace import materialize


def summarize_reasons(dlq: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Letters, copies, users and lawful amounts per hour written and reason."""
    letters = dead_letters(dlq, "user_id", "amount", "error_reason")
    groups = letters.groupBy(
        floor_time("written_at", HOUR).alias("written_hour"),
        dlq_reason_label().alias("reason"),
    ).agg(
        F.count("*").alias("letter_count"),
        F.sum("copy_count").alias("copy_count"),
        count_distinct(when(~is_blank("user_id"), col("user_id"))).alias("user_count"),
        F.sum(when(amount_in_range(policy), col("amount")).otherwise(0.0)).alias(
            "held_amount"
        ),
    )
    hour_count = F.sum("letter_count").over(Window.partitionBy("written_hour"))
    return groups.withColumn("hour_share", col("letter_count") / hour_count)


def compute_backlog_age(dlq: DataFrame, fixes: DataFrame) -> DataFrame:
    """Per reason: the ages of the letters without a fix, as of the latest activity, and the median wait for one."""
    copies = decode_deliveries(dlq, DLQ_ROUTE, *PAYLOAD_FIELDS, "error_reason").filter(
        "is_readable"
    )
    letters = materialize(
        apply_fixes(copies, fixes).select("old_reason", "written_at", "first_fixed_at")
    )
    report_time = letters.agg(F.max(greatest("written_at", "first_fixed_at"))).scalar()
    is_open = isnull("first_fixed_at")
    age = col("open_seconds")
    ages = (
        letters.withColumn(
            "open_seconds",
            when(is_open, micros_between("written_at", report_time) / 1e6),
        )
        .groupBy("old_reason")
        .agg(
            F.count("*").alias("letter_count"),
            count_if(~is_open).alias("fixed_count"),
            count_if(age < HOUR).alias("open_under_1h"),
            count_if((age >= HOUR) & (age < DAY)).alias("open_1h_to_24h"),
            count_if(age >= DAY).alias("open_from_24h"),
            F.min(when(is_open, col("written_at"))).alias("oldest_open_at"),
        )
    )
    waits = rank_distinct_values(
        letters.filter(~is_open),
        ["old_reason"],
        micros_between("written_at", "first_fixed_at"),
    )
    medians = waits.groupBy("old_reason").agg(
        (exact_median() / 1e6).alias("median_fix_seconds")
    )
    return ages.join(medians, "old_reason", "left")


def rank_users(valid: DataFrame, dlq: DataFrame, top: int = 10) -> DataFrame:
    """The `top` users by letters for each reason, with their accepted messages for comparison."""
    settled = deduplicate_by_origin(
        decode_output_topics(valid, dlq, "user_id", "error_reason"),
        "user_id",
        "error_reason",
    )
    reason = when(col("is_letter"), dlq_reason_label()).alias("reason")
    tallies = settled.filter(~is_blank("user_id")).groupBy("user_id", reason).count()
    of_user = Window.partitionBy("user_id")
    count = col("count")
    rated = tallies.select(
        "reason",
        "user_id",
        count.alias("letter_count"),
        F.sum(when(isnull("reason"), count).otherwise(0))
        .over(of_user)
        .alias("valid_count"),
        (count / F.sum(count).over(of_user)).alias("reason_rate"),
    ).filter(isnotnull("reason"))
    # Spark applies a limit on row_number before the shuffle too, so each task sends only its own leaders.
    rank = row_number().over(
        Window.partitionBy("reason").orderBy(desc("letter_count"), "user_id")
    )
    ranked = rated.select(
        "reason",
        rank.alias("user_rank"),
        "user_id",
        "letter_count",
        "valid_count",
        "reason_rate",
    )
    return ranked.filter(col("user_rank") <= top)


def group_invalid_values(dlq: DataFrame) -> DataFrame:
    """Rejected timestamps by their shape, with 9 for any digit, and rejected sources by their value."""
    letters = dead_letters(
        dlq, "user_id", "timestamp", "source", "error_reason", "kafka_timestamp"
    )
    is_timestamp = col("error_reason") == INVALID_TIMESTAMP_FORMAT
    value = coalesce(
        when(is_timestamp, col("timestamp")).otherwise(col("source")), lit("")
    )
    pattern = when(is_timestamp, regexp_replace(value, "[0-9]", "9")).otherwise(value)
    return (
        letters.filter(
            col("error_reason").isin(INVALID_TIMESTAMP_FORMAT, INVALID_SOURCE)
        )
        .groupBy("error_reason", pattern.alias("value_pattern"))
        .agg(
            F.count("*").alias("letter_count"),
            count_distinct("user_id").alias("user_count"),
            F.min(value).alias("example"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )


def sample_dead_letters(dlq: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """A uniform sample of `size` letters per reason. Lots are hashes of the origin, so a seed always draws alike."""
    letters = dead_letters(dlq, "error_reason").select(
        dlq_reason_label().alias("reason"), *POSITION_COLUMNS, *SINK_POSITION
    )
    letters = materialize(letters)
    by_lot = Window.partitionBy("reason").orderBy(
        xxhash64(lit(seed), *POSITION_COLUMNS), *POSITION_COLUMNS
    )
    drawn = letters.withColumn("draw_number", row_number().over(by_lot)).filter(
        col("draw_number") <= size
    )
    texts = extract_dlq_raw_json(
        LookupTable(
            drawn.select(*SINK_POSITION).toDF(*POSITION_COLUMNS), POSITION_COLUMNS
        ).join(dlq, "left_semi")
    )
    strata = letters.groupBy("reason").agg(
        F.count("*").alias("reason_count"),
        (F.count("*") / least(F.count("*"), lit(size))).alias("sample_weight"),
    )
    sample = drawn.join(texts, list(SINK_POSITION)).select(
        "reason", "draw_number", *POSITION_COLUMNS, "raw_json"
    )
    return sample.join(strata, "reason")


def dlq_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead-letter topic by hour and reason."""
    return summarize_reasons(read_payloads(spark, data_dir, "dlq_messages"))


def dlq_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many dead letters nobody has touched, how old they are, and how soon the others got a fix."""
    return compute_backlog_age(
        read_payloads(spark, data_dir, "dlq_messages"),
        read_table(spark, data_dir, "dlq_fixes"),
    )


def dlq_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most dead letters for each reason."""
    return rank_users(*read_output_topics(spark, data_dir))


def dlq_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timestamp formats and source names that clients get wrong."""
    return group_invalid_values(read_payloads(spark, data_dir, "dlq_messages"))


def dlq_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty dead letters per reason for people to look at, weighted to stand for all."""
    return sample_dead_letters(read_payloads(spark, data_dir, "dlq_messages"))

"""Tests that skew-aware operators match their naive equivalents and spread hot keys across partitions."""

import statistics
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tests.building import collect_by_offset, make_df, payload, topic
from tests.comparing import assert_matches_sql, assert_tables_equal, to_sorted_tuples
from txnsieve import classify, screen
from txnsieve.catalog import CATALOG
from txnsieve.operators import lookup
from txnsieve.operators.copies import flag_duplicates
from txnsieve.operators.ranking import (
    exact_median,
    exact_percentile,
    rank_distinct_values,
)
from txnsieve.operators.running import (
    max_aggregate,
    min_aggregate,
    with_running_aggregates,
    total,
)
from txnsieve.plans.anomalies.robust import clip_baselines, find_robust_outliers
from txnsieve.plans.validation.duplicates import rank_duplicates
from txnsieve.sources.tables import read_table


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where half of the rows have key 0 and some have a null key."""
    key = when(col("id") % 2 == 0, 0).otherwise(nullif(col("id") % 997, lit(1)))
    return spark.range(6_000).select("id", key.alias("key"))


@pytest.fixture
def sixteen_tasks(spark):
    """Use 16 shuffle partitions and disable AQE and auto-broadcast so that skew is visible on small data."""
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Lower the size thresholds to force the large-table code paths."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "MAX_CONSTANT_ROWS", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_LANE", 20)
    monkeypatch.setattr("txnsieve.plans.broker.consumers.LISTED_COMMITS", 1)


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("lanes", [1, 7, 65_536])
def test_flag_duplicates_flags_all_but_first_row_per_key(skewed, lanes):
    expected_df = skewed.withColumn(
        "is_repeat", row_number().over(Window.partitionBy("key").orderBy("id")) > 1
    )
    assert_tables_equal(flag_duplicates(skewed, ["key"], ["id"], lanes), expected_df)


@pytest.mark.parametrize(
    "key", ["nullif(key, 0)", "id % 997"], ids=["null is crowded", "none is crowded"]
)
def test_flag_duplicates_matches_window_regardless_of_key_skew(skewed, key):
    df = skewed.withColumn("key", expr(key))
    expected_df = df.withColumn(
        "is_repeat", row_number().over(Window.partitionBy("key").orderBy("id")) > 1
    )
    assert_tables_equal(flag_duplicates(df, ["key"], ["id"]), expected_df)


def test_resend_loop_is_spread_across_partitions_and_only_first_message_is_valid(
    spark, sixteen_tasks
):
    payloads = [
        payload(user_id="looping" if offset % 2 else f"user {offset}")
        for offset in range(6_000)
    ]
    classified_df = classify(topic(spark, payloads))
    assert max_partition_fraction(classified_df.filter("NOT is_valid")) < 0.2
    assert collect_by_offset(
        classified_df.filter("is_valid"), "kafka_offset"
    ) == sorted([1, *range(0, 6_000, 2)])


def test_flag_duplicates_spreads_hot_key_across_partitions(skewed, sixteen_tasks):
    assert (
        max_partition_fraction(
            flag_duplicates(skewed, ["key"], ["id"], lanes=128).filter("is_repeat")
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_matches_plain_join(spark, skewed, nothing_is_small, how):
    lookup_df = make_df(
        spark,
        "key bigint, fact string",
        [(0, "hot"), (0, "twice"), (3, "rare"), (None, "no key")],
    )
    assert_tables_equal(
        lookup.LookupTable(lookup_df, ["key"]).join(skewed, how, spread_by=["id"]),
        skewed.join(lookup_df, "key", how),
    )


def test_non_broadcast_lookup_spreads_hot_key_across_partitions(
    spark, skewed, nothing_is_small, sixteen_tasks
):
    lookup_df = spark.range(997).toDF("key")
    assert (
        max_partition_fraction(
            lookup.LookupTable(lookup_df, ["key"]).join(skewed, spread_by=["id"])
        )
        < 0.2
    )


def test_can_inline_in_plan_checks_byte_size(spark):
    assert lookup.can_inline_in_plan(make_df(spark, "text string", [("x",)]))
    assert not lookup.can_inline_in_plan(
        make_df(spark, "text string", [("x" * lookup.MAX_LITERAL_BYTES,)])
    )


@pytest.mark.parametrize("block_length", [1, 7, 1_000])
def test_running_aggregates_match_single_ordered_window(spark, block_length):
    rng = Random(block_length)
    rows = [
        (rng.choice("ab"), position, rng.choice((None, -4, 1, 9, 30)))
        for position in rng.sample(range(200), 80)
    ]
    df = make_df(spark, "key string, place int, value bigint", rows)
    actual_df = with_running_aggregates(
        df,
        keys=["key"],
        order=["place"],
        block=floor(col("place") / block_length),
        through={"so_far": total("value")},
        before={"record": max_aggregate("value")},
        overall={"least": min_aggregate("value")},
    )
    ordered_window = Window.partitionBy("key").orderBy("place")
    expected_columns = {
        "so_far": zeroifnull(F.sum("value").over(ordered_window)),
        "record": F.max("value").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "least": F.min("value").over(Window.partitionBy("key")),
    }
    assert_tables_equal(actual_df, df.withColumns(expected_columns))


def test_exact_percentiles_match_per_group_sort(spark):
    rng, groups = Random(3), defaultdict(list)
    rows = [
        (size, rng.randrange(-20, 20)) for size in (1, 2, 20, 101) for _ in range(size)
    ]
    for key, value in sorted(rows):
        groups[key].append(value)
    ranked_df = rank_distinct_values(
        make_df(spark, "key int, number int", rows), ["key"], col("number")
    )
    actual_df = ranked_df.groupBy("key").agg(
        exact_median().alias("median"), exact_percentile(95).alias("p95")
    )
    p95_ranks = {1: 1, 2: 2, 20: 19, 101: 96}
    assert to_sorted_tuples(actual_df) == [
        (key, statistics.median(group), group[p95_ranks[key] - 1])
        for key, group in groups.items()
    ]


def test_duplicate_ranks_match_sql_for_groups_too_large_to_collect(
    odd_messages, odd_dir
):
    assert_matches_sql(
        rank_duplicates(screen(odd_messages), max_gathered=2),
        "flag_batch_duplicates",
        odd_dir,
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (find_robust_outliers, "amount_robust_anomalies"),
        (clip_baselines, "amount_clipped_baselines"),
    ],
)
def test_user_statistics_match_sql_for_groups_too_large_to_collect(
    spark, odd_dir, job, name
):
    assert_matches_sql(
        job(read_table(spark, odd_dir, "txn_history"), max_gathered=11), name, odd_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "rule_table_validation",
        "rule_change_impact",
        "schema_conformance",
        "amount_zscore_anomalies",
        "consumer_group_lag",
        "consumer_lag_history",
        "retention_losses",
        "reject_rate_incidents",
        "rate_limited_batches",
        "watermark_progress",
        "dlq_apply_fixes",
        "stream_cross_batch_dedup",
        "stream_watermark_routing",
        "stream_dlq_retry",
        "stream_amount_alerts",
    ],
)
def test_jobs_match_sql_with_broadcast_disabled(spark, odd_dir, nothing_is_small, name):
    assert_matches_sql(CATALOG[name](spark, odd_dir), name, odd_dir)

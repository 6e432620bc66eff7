"""Validation rule analysis: overlap between violations and the impact of rule changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    count_distinct,
    get,
    inline,
    size,
    split,
    when,
)

from txnsieve.config import DEFAULT_POLICY, LATE_EVENT, Policy
from txnsieve.functions.checks import field_checks
from txnsieve.functions.labels import outcome_label
from txnsieve.operators.classification import screen
from txnsieve.operators.decoding import decode
from txnsieve.operators.evaluation import with_columns_evaluated_once
from txnsieve.operators.rule_sets import apply_rule_sets
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sources.tables import read_payloads, read_table


def count_violation_sets(
    messages: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count messages per combination of violated rules, evaluating each rule independently."""
    checks = [*field_checks(policy), (LATE_EVENT, col("is_late"))]
    error_codes = [when(is_violated, code) for code, is_violated in checks]
    combination_counts = (
        screen(messages, policy)
        .groupBy(concat_ws("+", *error_codes).alias("codes"))
        .count()
    )
    has_no_violations = col("codes") == ""
    # Seven rules give at most 128 combinations, so an unpartitioned window is safe for the total.
    return combination_counts.select(
        when(has_no_violations, "NONE").otherwise(col("codes")).alias("violations"),
        when(has_no_violations, 0)
        .otherwise(size(split("codes", r"\+")))
        .alias("violation_count"),
        col("count").alias("message_count"),
        (col("count") / F.sum("count").over(Window.partitionBy())).alias(
            "message_share"
        ),
    )


def compare_rule_sets(
    messages: DataFrame, rules: DataFrame, baseline: str = "current"
) -> DataFrame:
    """Compare each rule set with `baseline`, aggregating messages, users and amounts per outcome pair."""
    evaluated = apply_rule_sets(decode(messages), rules, carry=("user_id", "amount"))
    baseline_verdict = get(
        "verdicts", (array_position("verdicts.rule_set", baseline) - 1).cast("int")
    )
    pairs = with_columns_evaluated_once(
        evaluated, in_force=baseline_verdict, all_sets=col("verdicts")
    ).select("*", inline("all_sets"))
    is_positive_finite = (col("amount") > 0) & (col("amount") < float("inf"))
    return (
        pairs.filter(col("rule_set") != col("in_force.rule_set"))
        .groupBy(
            "rule_set",
            outcome_label("in_force.error_reason").alias("current_outcome"),
            outcome_label().alias("new_outcome"),
        )
        .agg(
            count("*").alias("message_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum(when(is_positive_finite, col("amount")).otherwise(0.0)).alias(
                "total_amount"
            ),
        )
    )


def rule_violation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often rule violations co-occur, which a message's single error code does not show."""
    return count_violation_sets(read_payloads(spark, data_dir))


def rule_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failing rule of each stored rule set for each input message."""
    rules = read_table(spark, data_dir, "validation_rules")
    return apply_rule_sets(decode(read_payloads(spark, data_dir)), rules).select(
        *POSITION_COLUMNS, inline("verdicts")
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how outcomes would change if another stored rule set replaced the current one."""
    return compare_rule_sets(
        read_payloads(spark, data_dir), read_table(spark, data_dir, "validation_rules")
    )

"""Table-driven validation using ordered rule sets."""

from collections.abc import Callable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    inline,
    isnan,
    isnull,
    length,
    lit,
    struct,
    when,
)

from txnsieve.functions.checks import first_match, is_blank
from txnsieve.operators.lookup import LookupTable, can_inline_in_plan
from txnsieve.schemas import POSITION_COLUMNS

Fields = Mapping[str, Column] | Column

_PARAMETER_TYPES = {
    "min_value": "double",
    "max_value": "double",
    "allowed_values": "array<string>",
}


def _is_out_of_range(value: Column, rule: Fields) -> Column:
    return ((value < rule["min_value"]) & ~isnan(rule["min_value"])) | (
        value > rule["max_value"]
    )


def _is_disallowed_value(text: Column, rule: Fields) -> Column:
    return text.isNotNull() & ~coalesce(
        array_contains(rule["allowed_values"], text), lit(False)
    )


# Failure predicate for each check type.
_FAILURE_PREDICATES: dict[str, Callable[[Fields, Fields], Column]] = {
    "required": lambda field, rule: field["is_missing"],
    "range": lambda field, rule: isnan(field["number"])
    | _is_out_of_range(field["number"], rule),
    "length": lambda field, rule: _is_out_of_range(length(field["text"]), rule),
    "one_of": lambda field, rule: _is_disallowed_value(field["text"], rule),
}


def _rule_input_fields() -> dict[str, dict[str, Column]]:
    """Return the check inputs for each field. Inputs that do not apply to its type are null, so those checks pass."""
    defaults = {"number": lit(None).cast("double"), "text": lit(None).cast("string")}
    string_fields = ("user_id", "timestamp", "source")
    return {
        **{
            name: {**defaults, "text": col(name), "is_missing": is_blank(name)}
            for name in string_fields
        },
        "amount": {**defaults, "number": col("amount"), "is_missing": isnull("amount")},
        "event_time": {**defaults, "is_missing": isnull("event_time")},
    }


def _apply_compiled(
    payments: DataFrame, rules: list[Row], carry: Sequence[str]
) -> DataFrame:
    fields = _rule_input_fields()
    result_type = "struct<rule_set:string,rule_id:bigint,error_reason:string>"

    def build_result(
        rule_set: str, rule_id: int | None = None, error_code: str | None = None
    ) -> Column:
        return struct(lit(rule_set), lit(rule_id), lit(error_code)).cast(result_type)

    def compile_rule(rule: Row) -> tuple[Column, Column]:
        parameters = {
            name: lit(rule[name]).cast(dtype)
            for name, dtype in _PARAMETER_TYPES.items()
        }
        fails = _FAILURE_PREDICATES[rule.check_kind](
            fields[rule.field_name], parameters
        )
        return build_result(rule.rule_set, rule.rule_id, rule.error_code), fails

    results = []
    sorted_rules = sorted(
        rules, key=lambda rule: (rule.rule_set, rule.priority, rule.rule_id)
    )
    for rule_set, group in groupby(sorted_rules, key=lambda rule: rule.rule_set):
        cases = [
            compile_rule(rule)
            for rule in group
            if rule.check_kind in _FAILURE_PREDICATES and rule.field_name in fields
        ]
        results.append(first_match([*cases, (build_result(rule_set), lit(True))]))
    return payments.select(
        *POSITION_COLUMNS,
        *carry,
        array(*results).cast(f"array<{result_type}>").alias("verdicts"),
    )


def _apply_joined(
    payments: DataFrame, rules: DataFrame, carry: Sequence[str]
) -> DataFrame:
    fields = _rule_input_fields()
    field_structs = [
        struct(
            lit(name).alias("field"),
            *[column.alias(input_name) for input_name, column in inputs.items()],
        )
        for name, inputs in fields.items()
    ]
    unpivoted = payments.select(
        *POSITION_COLUMNS, *carry, inline(array(*field_structs))
    )
    # Rules on unknown fields never fail, but still join to every payment so that their rule set produces a result.
    is_known_field = col("field_name").isin(*fields)
    rules_by_field = rules.withColumn(
        "field", when(is_known_field, col("field_name")).otherwise("amount")
    )
    field = struct("number", "text", "is_missing")
    rule = struct(*_PARAMETER_TYPES)
    fails = first_match(
        [
            (check(field, rule), col("check_kind") == kind)
            for kind, check in _FAILURE_PREDICATES.items()
        ]
    )
    failure = when(
        is_known_field & fails,
        struct("priority", "rule_id", col("error_code").alias("error_reason")),
    )
    joined = LookupTable(rules_by_field, ["field"]).join(unpivoted)
    rule_set_results = joined.groupBy(*POSITION_COLUMNS, *carry, "rule_set").agg(
        F.min(failure).alias("failure")
    )
    result = struct("rule_set", "failure.rule_id", "failure.error_reason")
    return rule_set_results.groupBy(*POSITION_COLUMNS, *carry).agg(
        collect_list(result).alias("verdicts")
    )


def apply_rule_sets(
    payments: DataFrame, rules: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each decoded payment's Kafka position and `carry` columns, with one result per rule set in `verdicts`.

    Each result is the (rule_set, rule_id, error_reason) of the set's first failing rule by priority and
    ID; the last two are null if all rules pass. Small rule tables are compiled into a single projection
    with no shuffle. Larger ones are joined to the unpivoted payments on field name.
    """
    if can_inline_in_plan(rules):
        return _apply_compiled(payments, rules.collect(), carry)
    return _apply_joined(payments, rules, carry)

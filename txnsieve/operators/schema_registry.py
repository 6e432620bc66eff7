"""Match payloads against the registered versions of the payload schema.

A small registry is compiled into a single projection. For a larger one, each distinct payload
schema (`shape`) is matched once and the result is joined back.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from txnsieve.functions.json_text import deduplicate_fields
from txnsieve.operators.decoding import with_payload_schema
from txnsieve.operators.evaluation import with_columns_evaluated_once
from txnsieve.operators.lookup import LookupTable, can_inline_in_plan
from txnsieve.workspace import materialize

_VIOLATION_COUNT_COLUMNS = ("missing_count", "mistyped_count", "unknown_count")


def _count_schema_violations(shapes: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the missing, mistyped and unknown fields of each shape against each candidate version."""
    versions_df = materialize(
        registry.groupBy("schema_version").agg(
            count_if("is_required").alias("required")
        )
    )
    shape_sizes_df = shapes.withColumn(
        "members", deduplicate_fields(col("shape"))
    ).withColumn("size", size("members"))
    fields_df = shape_sizes_df.select(
        "shape_id", "size", inline("members").alias("field_name", "found")
    )
    matched_fields_df = LookupTable(registry, ["field_name"]).join(
        fields_df, spread_by=["shape_id"]
    )

    # A version with no fields in common can only be best if it has the fewest required fields, so always include that one.
    fallback_version = versions_df.agg(
        max_by("schema_version", struct(-col("required"), "schema_version"))
    ).scalar()
    fallback_df = shape_sizes_df.select(
        "shape_id", "size", fallback_version.alias("schema_version")
    )
    candidates_df = matched_fields_df.unionByName(fallback_df, allowMissingColumns=True)

    has_value = col("found") != "null"
    return (
        LookupTable(versions_df, ["schema_version"])
        .join(candidates_df, spread_by=["shape_id"])
        .groupBy("shape_id", "schema_version")
        .agg(
            (F.max("required") - count_if(has_value & col("is_required"))).alias(
                "missing_count"
            ),
            count_if(has_value & (col("found") != col("json_type"))).alias(
                "mistyped_count"
            ),
            (F.max("size") - F.count("found")).alias("unknown_count"),
        )
    )


def _find_best_versions(payloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the version with the fewest violations for each distinct `shape`, preferring the latest on ties."""
    distinct_df = payloads.select("shape").filter(isnotnull("shape")).distinct()
    shapes_df = materialize(
        distinct_df.withColumn("shape_id", monotonically_increasing_id())
    )
    total_violations = sum(map(col, _VIOLATION_COUNT_COLUMNS))
    counts = [col(name).cast("int").alias(name) for name in _VIOLATION_COUNT_COLUMNS]
    version_match = struct(
        "schema_version", *counts, (total_violations == 0).alias("conforms")
    )
    best_match = max_by(
        version_match, struct(-total_violations, "schema_version")
    ).alias("best")
    best_matches_df = (
        _count_schema_violations(shapes_df, registry)
        .groupBy("shape_id")
        .agg(best_match)
    )
    return shapes_df.join(best_matches_df, "shape_id").select("shape", "best.*")


def _match_compiled(payloads: DataFrame, registry_rows: list[Row]) -> DataFrame:
    """Add the best-matching version, its violation counts and `conforms`. `registry_rows` must not be empty."""

    def count_matches(array_col: str, expected: list[str]) -> Column:
        return size(array_intersect(array_col, lit(expected).cast("array<string>")))

    def match_version(version: int, fields: list[Row]) -> Column:
        names = [row.field_name for row in fields]
        required = [row.field_name for row in fields if row.is_required]
        counts = [
            len(required) - count_matches("_given", required),
            count_matches("_given", names)
            - count_matches(
                "_typed", [f"{row.json_type} {row.field_name}" for row in fields]
            ),
            size("_members") - count_matches("_members.field_name", names),
        ]
        count_cols = [
            count.alias(name) for count, name in zip(counts, _VIOLATION_COUNT_COLUMNS)
        ]
        return struct(lit(version).cast("bigint").alias("schema_version"), *count_cols)

    def score_match(version_match: Column) -> Column:
        return struct(
            (-sum(version_match[name] for name in _VIOLATION_COUNT_COLUMNS)).alias(
                "merit"
            ),
            version_match.alias("fit"),
        )

    fields_df = with_columns_evaluated_once(
        payloads, _members=deduplicate_fields(col("shape"))
    )
    non_null_fields = F.filter("_members", lambda field: field["json_type"] != "null")
    typed_fields = transform(
        non_null_fields,
        lambda field: concat_ws(" ", field["json_type"], field["field_name"]),
    )
    typed_df = with_columns_evaluated_once(
        fields_df, _given=non_null_fields["field_name"], _typed=typed_fields
    )

    fields_by_version = groupby(
        sorted(registry_rows, key=lambda row: row.schema_version),
        lambda row: row.schema_version,
    )
    matches = array(
        *[match_version(version, list(fields)) for version, fields in fields_by_version]
    )
    matched_df = with_columns_evaluated_once(
        typed_df,
        _best=when(isnotnull("shape"), array_max(transform(matches, score_match))),
    )
    return matched_df.select(
        *payloads.columns, "_best.fit.*", (col("_best.merit") == 0).alias("conforms")
    )


def match_schema_versions(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the best-matching `schema_version`, its three violation counts and `conforms` to topic messages.

    Violations are required fields that are missing or null, fields with the wrong type, and fields
    that the version does not define. The version and counts are null if the value is not a JSON object
    or the registry is empty.
    """
    payloads_df = with_payload_schema(messages)
    if can_inline_in_plan(registry) and (registry_rows := registry.collect()):
        matched_df = _match_compiled(payloads_df, registry_rows)
    else:
        matched_df = LookupTable(
            materialize(_find_best_versions(payloads_df, registry)), ["shape"]
        ).join(payloads_df, "left")
    conforms = coalesce("conforms", lit(False)).alias("conforms")
    return matched_df.select(
        *messages.columns, "schema_version", *_VIOLATION_COUNT_COLUMNS, conforms
    )

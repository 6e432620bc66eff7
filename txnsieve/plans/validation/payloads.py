"""Payload profiling and conformance checks for detecting schema drift in client messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, isnotnull, when

from txnsieve.functions.json_text import deduplicate_fields, decode_utf8
from txnsieve.operators.decoding import with_payload_schema
from txnsieve.operators.schema_registry import match_schema_versions
from txnsieve.schemas import PAYLOAD_FIELDS, POSITION_COLUMNS
from txnsieve.sinks.side_outputs import write_new_table
from txnsieve.sources.tables import read_payloads, read_table
from txnsieve.workspace import materialize, new_run_path


def profile_fields(messages: DataFrame) -> DataFrame:
    """Compute the frequency and first and last arrival time per top-level field name and type in JSON object payloads."""
    object_payloads = with_payload_schema(messages).filter(isnotnull("shape"))
    schema_stats = materialize(
        object_payloads.groupBy("shape").agg(
            count("*").alias("messages"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )
    exploded_fields = schema_stats.select(
        "messages", "first_seen", "last_seen", inline(deduplicate_fields(col("shape")))
    )
    field_stats = exploded_fields.groupBy("field_name", "json_type").agg(
        F.sum("messages").alias("message_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return field_stats.select(
        "field_name",
        "json_type",
        "message_count",
        (col("message_count") / schema_stats.agg(F.sum("messages")).scalar()).alias(
            "message_share"
        ),
        "first_seen",
        "last_seen",
        col("field_name").isin(*PAYLOAD_FIELDS).alias("is_declared"),
    )


def check_conformance(messages: DataFrame, registry: DataFrame, path: str) -> DataFrame:
    """Write and return each message's best-matching schema version.

    The `conforms=false` partition under `path` is the quarantine and the only partition that retains raw payloads.
    """
    schema_matches = match_schema_versions(
        messages.select(*POSITION_COLUMNS, "kafka_value"), registry
    ).select(
        *POSITION_COLUMNS,
        "schema_version",
        "missing_count",
        "mistyped_count",
        "unknown_count",
        "conforms",
        when(~col("conforms"), decode_utf8("kafka_value")).alias("raw_json"),
    )
    return write_new_table(schema_matches, path, split_by="conforms").drop("raw_json")


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field and JSON type in the input payloads, declared or not, including when it was first seen."""
    return profile_fields(read_payloads(spark, data_dir))


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each input payload to the closest registered schema version and quarantine nonconforming payloads."""
    registry = read_table(spark, data_dir, "payload_schemas")
    return check_conformance(
        read_payloads(spark, data_dir), registry, new_run_path(spark, "conformance")
    )

"""Getting rejected payments back: operators' fixes, automatic repairs, and release to the valid output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from txnsieve.config import (
    DEFAULT_POLICY,
    DLQ_ROUTE,
    DUPLICATE_EVENT,
    VALID_ROUTE,
    Policy,
)
from txnsieve.functions.checks import field_error
from txnsieve.functions.labels import dlq_reason_label
from txnsieve.functions.repairs import repair_amount, repair_source, repair_timestamp
from txnsieve.operators.classification import validate_payments, reject_where
from txnsieve.operators.copies import deduplicate_keep_first
from txnsieve.operators.decoding import with_event_time, with_json_fields
from txnsieve.operators.deliveries import (
    SINK_POSITION,
    decode_deliveries,
    extract_dlq_raw_json,
    quarantine_malformed,
)
from txnsieve.operators.evaluation import with_columns_evaluated_once
from txnsieve.operators.letters import apply_fixes, dead_letters, deduplicate_fixes
from txnsieve.operators.lookup import LookupTable
from txnsieve.operators.routing import (
    decode_outgoing,
    with_outgoing_message,
    with_route,
)
from txnsieve.schemas import PAYLOAD_FIELDS, POSITION_COLUMNS, SINK_FIELDS
from txnsieve.sinks.side_outputs import append_missing, read_or_empty
from txnsieve.sources.tables import read_output_topics, read_payloads, read_table
from txnsieve.workspace import materialize, new_run_path

_RETRY_MESSAGE_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, key string, value string"
)


def patch_dead_letters(
    dlq: DataFrame, fixes: DataFrame, orphans_path: str
) -> DataFrame:
    """Every letter with its fixes applied. Fixes that name no readable letter are added to `orphans_path`."""
    decoded = decode_deliveries(dlq, DLQ_ROUTE, *PAYLOAD_FIELDS, "error_reason")
    copies = materialize(decoded.filter("is_readable").drop("kafka_value"))
    addresses = LookupTable(copies.select(*SINK_POSITION), SINK_POSITION)
    orphans = addresses.join(
        deduplicate_fixes(fixes, "fix_note"), "left_anti", spread_by=["fix_id"]
    )
    append_missing(orphans, orphans_path, ["fix_id"])
    return apply_fixes(copies, fixes)


def repair_dead_letters(
    dlq: DataFrame, retry_path: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Every letter with its badly formatted values rewritten, and the field fault that remains, if any.

    Letters that now pass the field rules are added to `retry_path` with their raw text.
    """
    letters = dead_letters(dlq, "raw_json", "error_reason")
    sent = with_json_fields(letters, col("raw_json"), PAYLOAD_FIELDS).withColumnRenamed(
        "timestamp", "sent_timestamp"
    )
    repaired = with_columns_evaluated_once(
        sent, timestamp=repair_timestamp(col("sent_timestamp"))
    ).withColumns(
        {
            "amount": repair_amount(col("amount"), col("raw_json")),
            "source": repair_source(col("source"), policy.sources),
        }
    )
    reasons = [
        dlq_reason_label().alias("old_reason"),
        field_error(policy).alias("new_reason"),
    ]
    checked = materialize(
        with_event_time(repaired).select(
            *POSITION_COLUMNS, *PAYLOAD_FIELDS, *reasons, "raw_json"
        )
    )
    append_missing(
        checked.filter(isnull("new_reason")).drop("new_reason"),
        retry_path,
        POSITION_COLUMNS,
    )
    return checked.drop("raw_json")


def revalidate_dead_letters(
    dlq: DataFrame, fixes: DataFrame, quarantine_path: str, policy: Policy
) -> DataFrame:
    """Every letter with its fixes applied, and the `error_reason` that its fields and its original arrival now give.

    Unreadable messages are added to `quarantine_path`. A letter's text is left behind, and found by its place.
    """
    decoded = decode_deliveries(dlq, DLQ_ROUTE, *PAYLOAD_FIELDS, "error_reason")
    patched = apply_fixes(
        quarantine_malformed(decoded, quarantine_path),
        fixes,
        "kafka_timestamp",
        *SINK_POSITION,
    )
    return validate_payments(with_event_time(patched), policy)


def reject_duplicate_payments(letters: DataFrame, accepted: DataFrame) -> DataFrame:
    """Mark the letters whose origin or payment is already accepted, and all but the first of the other copies."""

    def not_accepted(rows: DataFrame, names: list[str]) -> DataFrame:
        return rows.join(accepted.select(*names).distinct(), names, "left_anti")

    payment = ["user_id", "timestamp"]
    new_origins = not_accepted(
        letters.filter(isnull("error_reason")), list(POSITION_COLUMNS)
    )
    new_payments = not_accepted(
        deduplicate_keep_first(new_origins, payment, POSITION_COLUMNS), payment
    )
    marked = letters.join(
        new_payments.select(*POSITION_COLUMNS, lit(True).alias("is_new")),
        list(POSITION_COLUMNS),
        "left",
    )
    return reject_where(marked, isnull("is_new"), DUPLICATE_EVENT)


def select_revalidation_results(judged: DataFrame) -> DataFrame:
    """What an operator wants to know about each judged letter: its values, and its old and new reason."""
    outcome = [
        col("error_reason").alias("new_reason"),
        col("is_valid").alias("is_recovered"),
    ]
    return judged.select(
        *POSITION_COLUMNS,
        "user_id",
        "amount",
        "event_time",
        "source",
        "old_reason",
        *outcome,
    )


def reprocess_letters(
    valid: DataFrame,
    dlq: DataFrame,
    fixes: DataFrame,
    path: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate the fixed letters again and release those that pass, never counting a payment twice.

    Lateness is judged by a letter's original arrival, so waiting for a fix does it no harm. Under
    `path`, released events go to `valid`, letters that still fail to `dlq` and unreadable messages to
    `quarantine`. Letters that an earlier run released there are skipped, and block their copies.
    Returns the verdict on every letter that was not skipped.
    """
    rechecked = revalidate_dead_letters(dlq, fixes, f"{path}/quarantine", policy)
    released = read_or_empty(
        dlq.sparkSession, f"{path}/{VALID_ROUTE}", _RETRY_MESSAGE_SCHEMA
    )
    letters = materialize(rechecked.join(released, list(POSITION_COLUMNS), "left_anti"))

    identity = [*POSITION_COLUMNS, "user_id", "timestamp"]
    delivered = decode_deliveries(valid, VALID_ROUTE, "user_id", "timestamp").filter(
        "is_readable"
    )
    accepted = delivered.select(*identity).union(
        decode_outgoing(released, "user_id", "timestamp").select(*identity)
    )
    judged = with_route(reject_duplicate_payments(letters, materialize(accepted)))
    with_texts = judged.join(extract_dlq_raw_json(dlq), list(SINK_POSITION), "left")
    verdicts = materialize(with_texts.select(*SINK_FIELDS, "old_reason"))

    outgoing = with_outgoing_message(verdicts).select(
        *POSITION_COLUMNS, "key", "value", "is_valid"
    )
    append_missing(
        outgoing.filter("is_valid").drop("is_valid"),
        f"{path}/{VALID_ROUTE}",
        POSITION_COLUMNS,
    )
    append_missing(
        outgoing.filter("NOT is_valid").drop("is_valid"),
        f"{path}/{DLQ_ROUTE}",
        [*POSITION_COLUMNS, "value"],
    )
    return select_revalidation_results(verdicts)


def dlq_apply_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead letters with the operators' corrections merged in, the latest value of each field winning."""
    dlq = read_payloads(spark, data_dir, "dlq_messages")
    fixes = read_table(spark, data_dir, "dlq_fixes")
    return patch_dead_letters(dlq, fixes, new_run_path(spark, "orphan-fixes"))


def dlq_auto_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead letters after repairing what is only a matter of format, and whether they now pass."""
    return repair_dead_letters(
        read_payloads(spark, data_dir, "dlq_messages"),
        new_run_path(spark, "repaired-letters"),
    )


def dlq_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new verdict on every dead letter after the operators' corrections."""
    fixes = read_table(spark, data_dir, "dlq_fixes")
    path = new_run_path(spark, "reprocessed-letters")
    return reprocess_letters(*read_output_topics(spark, data_dir), fixes, path)

"""Idempotently republish repaired dead letters to the valid topic, writing each payment once across runs.

The valid topic is the source of truth for what has been republished. A run that fails at any point is
therefore safe to retry, and there is no separate state that could diverge from what consumers have seen.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txnsieve.config import DEFAULT_POLICY, VALID_ROUTE, Policy
from txnsieve.functions.json_text import decode_utf8
from txnsieve.functions.times import DAY, floor_time
from txnsieve.operators.deliveries import (
    SINK_POSITION,
    decode_deliveries,
    extract_dlq_raw_json,
    quarantine_malformed,
)
from txnsieve.operators.lookup import LookupTable
from txnsieve.operators.routing import (
    decode_outgoing,
    with_outgoing_message,
    with_route,
)
from txnsieve.plans.dead_letters.reprocessing import (
    select_revalidation_results,
    revalidate_dead_letters,
    reject_duplicate_payments,
)
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sinks.batches import write_batch_idempotent
from txnsieve.sinks.topics import ArchivedTopic, Topic
from txnsieve.sources.tables import read_output_topics, read_table
from txnsieve.workspace import Folder, materialize, new_run_path


def republish_letters(
    valid: Topic,
    dlq: DataFrame,
    fixes: DataFrame,
    path: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Revalidate every dead letter with its fixes, append those that pass to `valid`, and return all results.

    The dead-letter topic is not modified. Under `path`, malformed messages from both topics go to `quarantine`,
    and each run adds a numbered report to `still_failing`. That report lists records republished by an earlier
    run as duplicates, like any other record whose source position or payment is already in the valid topic.
    """
    quarantine_path = f"{path}/quarantine"
    accepted = quarantine_malformed(
        decode_deliveries(valid.read(), VALID_ROUTE, "user_id", "timestamp"),
        quarantine_path,
    )
    dead_letters = materialize(
        revalidate_dead_letters(dlq, fixes, quarantine_path, policy)
    )
    routed = materialize(with_route(reject_duplicate_payments(dead_letters, accepted)))
    valid.append(with_outgoing_message(_with_raw_json(routed.filter("is_valid"), dlq)))

    results = select_revalidation_results(routed)
    reports_dir = Folder(dlq.sparkSession, path) / "still_failing"
    write_batch_idempotent(
        results.filter("NOT is_recovered").write.format("parquet"),
        reports_dir,
        len(reports_dir.names()) + 1,
    )
    return results


def _with_raw_json(dead_letters: DataFrame, dlq: DataFrame) -> DataFrame:
    """Add `raw_json` to the given dead letters without reparsing the rest of the topic."""
    position_lookup = LookupTable(
        dead_letters.select(*SINK_POSITION).toDF(*POSITION_COLUMNS), POSITION_COLUMNS
    )
    return dead_letters.join(
        extract_dlq_raw_json(position_lookup.join(dlq, "left_semi")),
        list(SINK_POSITION),
        "left",
    )


def dlq_republish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish twice, first without the last day's fixes and then with all fixes, and return the appended messages."""
    run_dir = Folder(spark, new_run_path(spark, "republished-letters"))
    (archive, dlq), fixes = read_output_topics(spark, data_dir), read_table(
        spark, data_dir, "dlq_fixes"
    )
    valid = ArchivedTopic(archive, run_dir / "valid_topic")
    last_day = fixes.agg(floor_time(F.max("submitted_at"), DAY)).scalar()
    for available_fixes in (fixes.filter(col("submitted_at") < last_day), fixes):
        republish_letters(valid, dlq, available_fixes, run_dir.path)

    run_number = col("append_number").cast("int").alias("run_number")
    appended = decode_outgoing(
        valid.additions().select(run_number, decode_utf8("kafka_value").alias("value")),
        *POSITION_COLUMNS,
    )
    return appended.select(
        *POSITION_COLUMNS, "run_number", col("value").alias("json_value")
    )

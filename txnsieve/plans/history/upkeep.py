"""Upserts and compaction that keep only the earliest record of each payment in the history table."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from txnsieve.config import DEFAULT_POLICY, DUPLICATE_EVENT, VALID_ROUTE, Policy
from txnsieve.functions.checks import amount_in_range
from txnsieve.functions.times import format_event_time, utc_date
from txnsieve.operators.copies import deduplicate_keep_first, flag_duplicates
from txnsieve.operators.deliveries import (
    SINK_POSITION,
    decode_deliveries,
    quarantine_malformed,
)
from txnsieve.operators.routing import with_outgoing_message, with_route
from txnsieve.schemas import PAYMENT_KEYS, POSITION_COLUMNS, TABLE_SCHEMAS
from txnsieve.sinks.dated import DatePartitionedTable
from txnsieve.sinks.side_outputs import append_missing
from txnsieve.sources.tables import read_payloads, read_table
from txnsieve.workspace import Folder, materialize, new_run_path

_ARRIVAL_ORDER = ("kafka_timestamp", *POSITION_COLUMNS)
_PARTITIONED_HISTORY_SCHEMA = f"{TABLE_SCHEMAS['txn_history']}, event_date date"


class PaymentTable:
    """One row per payment, partitioned by event date. `merge_action` and `merge_id` track each row's last write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{_PARTITIONED_HISTORY_SCHEMA}, merge_action string, merge_id string"
        self._table = DatePartitionedTable(Folder(spark, path), schema, "event_date")

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, history: DataFrame) -> None:
        """Initialize the table with the earliest record of each payment in `history`."""
        deduplicated = deduplicate_keep_first(
            history, PAYMENT_KEYS, _ARRIVAL_ORDER, ("amount", "source")
        )
        metadata_columns = {
            "event_date": utc_date("event_time"),
            "merge_action": lit("kept"),
            "merge_id": lit("load"),
        }
        self._table.replace_dates(deduplicated.withColumns(metadata_columns))

    def merge(self, valid_messages: DataFrame, quarantine_path: str) -> DataFrame:
        """Upsert payments from the valid topic, updating a stored row only if the incoming record arrived earlier.

        Only date partitions with incoming rows are read and only those that change are rewritten, so merging
        the same messages again writes nothing. Malformed and incomplete messages are quarantined.
        Returns the table, with `merge_action` set to the action this merge applied to each row.
        """
        decoded = decode_deliveries(
            valid_messages, VALID_ROUTE, *PAYMENT_KEYS, "amount", "source"
        )
        incoming = quarantine_malformed(
            decoded, quarantine_path, required=(*PAYMENT_KEYS, "amount")
        )
        incoming = incoming.withColumn("event_date", utc_date("event_time"))
        existing = self.read().filter(self._table.is_date_of(incoming))

        # Existing rows take precedence on ties because their sink position is null and nulls sort first.
        deduplicated = deduplicate_keep_first(
            existing.unionByName(incoming, allowMissingColumns=True),
            (*PAYMENT_KEYS, "event_date"),
            (*_ARRIVAL_ORDER, *SINK_POSITION),
            ("amount", "source", "merge_action", "merge_id"),
            was_stored=bool_or(isnull("sink_offset")),
        )
        action = coalesce(
            "merge_action", when(col("was_stored"), "updated").otherwise("inserted")
        )
        current_merge_id = lit(uuid4().hex)
        merge_id = when(isnotnull("sink_offset"), current_merge_id).otherwise(
            col("merge_id")
        )
        merged = materialize(
            deduplicated.withColumns({"merge_action": action, "merge_id": merge_id})
        )
        changes = merged.filter(isnotnull("sink_offset"))
        self._table.replace_dates(merged.filter(self._table.is_date_of(changes)))
        current_action = when(
            col("merge_id") == current_merge_id, col("merge_action")
        ).otherwise("kept")
        return self.read().withColumn("merge_action", current_action)


def merge_payments(
    history: DataFrame, valid_messages: DataFrame, path: str
) -> DataFrame:
    """Upsert the valid topic into the table under `path` and return it. An empty table is first loaded from `history`."""
    table = PaymentTable(history.sparkSession, f"{path}/payments")
    if table.read().isEmpty():
        table.load(history)
    merged = table.merge(valid_messages, f"{path}/quarantine")
    return merged.select(
        *PAYMENT_KEYS, "amount", "source", *_ARRIVAL_ORDER, "merge_action"
    )


def compact(
    history: DataFrame, table_path: str, dlq_path: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Write each payment's earliest record to a new table and resends to `dlq_path`; return a reconciliation by date."""
    distinct_rows = history.groupBy(*history.columns).agg(count("*").alias("loads"))
    flagged = materialize(
        flag_duplicates(distinct_rows, PAYMENT_KEYS, _ARRIVAL_ORDER).withColumn(
            "event_date", utc_date("event_time")
        )
    )

    dlq_columns = {
        "timestamp": format_event_time("event_time"),
        "raw_json": lit(None).cast("string"),
        "error_reason": lit(DUPLICATE_EVENT),
    }
    dlq_messages = with_outgoing_message(
        with_route(flagged.filter("is_repeat").withColumns(dlq_columns))
    )
    append_missing(
        dlq_messages.select(*POSITION_COLUMNS, "key", "value"),
        dlq_path,
        POSITION_COLUMNS,
    )
    table = DatePartitionedTable(
        Folder(history.sparkSession, table_path),
        _PARTITIONED_HISTORY_SCHEMA,
        "event_date",
    )
    table.replace_dates(flagged.filter("NOT is_repeat"))

    stats_before = flagged.groupBy("event_date").agg(
        F.sum("loads").alias("rows_before"),
        F.sum(col("loads") - 1).alias("reloaded_rows"),
        count_if("is_repeat").alias("resent_rows"),
    )
    in_range_amount = when(amount_in_range(policy), col("amount")).otherwise(0.0)
    stored_by_date = table.read().groupBy("event_date")
    stats_after = stored_by_date.agg(
        count("*").alias("rows_after"), F.sum(in_range_amount).alias("amount_after")
    )
    return stats_before.join(stats_after, "event_date")


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid topic into the payment history and return each row marked as kept, inserted or updated."""
    history = read_table(spark, data_dir, "txn_history")
    valid_messages = read_payloads(spark, data_dir, "valid_messages")
    return merge_payments(
        history, valid_messages, new_run_path(spark, "merged-history")
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the payment history without reloaded or resent duplicates and report the rows removed per date."""
    path = new_run_path(spark, "compacted-history")
    return compact(
        read_table(spark, data_dir, "txn_history"), f"{path}/payments", f"{path}/dlq"
    )

"""Tests for batch job side outputs and idempotent reruns."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_sql,
    assert_tables_equal,
    run_sql,
    to_sorted_tuples,
)
from txnsieve import STRICT_POLICY, Policy, classify
from txnsieve.operators.decoding import decode_payloads
from txnsieve.operators.deliveries import SINK_POSITION
from txnsieve.operators.routing import decode_outgoing
from txnsieve.plans.dead_letters.reprocessing import (
    patch_dead_letters,
    repair_dead_letters,
    reprocess_letters,
)
from txnsieve.plans.delivery.audit import deduplicate_deliveries
from txnsieve.plans.history.publishing import encode_input_messages
from txnsieve.plans.history.upkeep import PaymentTable, compact
from txnsieve.plans.validation.backfill import IncompleteBackfillError, backfill
from txnsieve.plans.validation.payloads import check_conformance
from txnsieve.schemas import PAYMENT_KEYS, POSITION_COLUMNS, SINK_FIELDS
from txnsieve.sources.tables import read_table
from txnsieve.sql import load_sql

SECOND_DAY = date(2026, 3, 2)


@pytest.fixture
def table(spark, odd_dir):
    return lambda name: read_table(spark, odd_dir, name)


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_single_date_backfill_preserves_other_partitions(odd_messages, tmp_path):
    columns = (*SINK_FIELDS, "route")
    assert_tables_equal(
        backfill(odd_messages, str(tmp_path)).select(*columns),
        classify(odd_messages).select(*columns),
    )
    first_day_files = list_parquet_files(tmp_path / "arrival_date=2026-03-01")

    stored_df = backfill(
        odd_messages,
        str(tmp_path),
        first_date=SECOND_DAY,
        policy=Policy(min_amount=3, max_amount=3),
    )
    assert stored_df.count() == odd_messages.count()
    assert to_sorted_tuples(
        stored_df.filter("is_valid").select("arrival_date").distinct()
    ) == [(date(2026, 3, 1),)]
    assert (
        first_day_files
        and list_parquet_files(tmp_path / "arrival_date=2026-03-01") == first_day_files
    )


def test_single_date_backfill_detects_duplicates_from_previous_date(
    odd_messages, tmp_path
):
    stored_df = backfill(
        odd_messages, str(tmp_path), SECOND_DAY, SECOND_DAY, STRICT_POLICY
    )
    expected_df = classify(odd_messages, STRICT_POLICY).filter(
        "kafka_timestamp >= '2026-03-02T00:00:00Z'"
    )
    assert to_sorted_tuples(
        stored_df, *POSITION_COLUMNS, "error_reason"
    ) == to_sorted_tuples(expected_df, *POSITION_COLUMNS, "error_reason")


def test_backfill_raises_on_missing_messages(odd_messages, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "txnsieve.plans.validation.backfill.classify",
        lambda *args: classify(*args).limit(500),
    )
    with pytest.raises(IncompleteBackfillError):
        backfill(odd_messages, str(tmp_path))


def test_dlq_reprocessing_is_idempotent(table, written, tmp_path):
    inputs = (
        table("valid_messages"),
        table("dlq_messages"),
        table("dlq_fixes"),
        str(tmp_path),
    )
    first_run_df = reprocess_letters(*inputs)
    second_run_df = reprocess_letters(*inputs)
    recovered_positions = to_sorted_tuples(
        first_run_df.filter("is_recovered"), *POSITION_COLUMNS
    )
    assert (
        recovered_positions
        and to_sorted_tuples(written("valid"), *POSITION_COLUMNS) == recovered_positions
    )
    assert_tables_equal(second_run_df, first_run_df.filter("NOT is_recovered"))
    failed_df = decode_outgoing(written("dlq"), "error_reason")
    assert to_sorted_tuples(
        failed_df, *POSITION_COLUMNS, "error_reason"
    ) == to_sorted_tuples(second_run_df, *POSITION_COLUMNS, "new_reason")
    assert written("quarantine").count() == written("quarantine").distinct().count() > 0


def test_unreadable_deliveries_are_quarantined_once_with_raw_bytes(
    table, written, odd_dir, tmp_path
):
    for _ in range(2):
        deduplicate_deliveries(
            table("valid_messages"), table("dlq_messages"), str(tmp_path / "quarantine")
        )
    unreadable = run_sql(
        f"FROM ({load_sql('decode_sink_messages')}) WHERE NOT is_readable", odd_dir
    )
    assert to_sorted_tuples(
        written("quarantine"), "route", *SINK_POSITION
    ) == to_sorted_tuples(unreadable, "route", *SINK_POSITION)
    quarantined_rows = to_sorted_tuples(
        written("quarantine").filter("route = 'dlq'"), *SINK_POSITION, "kafka_value"
    )
    assert quarantined_rows and set(quarantined_rows) <= set(
        to_sorted_tuples(table("dlq_messages"), *POSITION_COLUMNS, "kafka_value")
    )


def test_every_fix_is_applied_or_written_as_orphan(table, written, tmp_path):
    patched_df = patch_dead_letters(
        table("dlq_messages"), table("dlq_fixes"), str(tmp_path / "orphans")
    )
    (applied_count,), orphan_count = (
        patched_df.agg(F.sum("fix_count")).first(),
        written("orphans").count(),
    )
    assert (
        orphan_count
        and applied_count + orphan_count == table("dlq_fixes").distinct().count()
    )


def test_repaired_dead_letters_are_written_to_retry_output_once(
    table, written, tmp_path
):
    for _ in range(2):
        repaired_df = repair_dead_letters(
            table("dlq_messages"), str(tmp_path / "retry")
        )
    valid_positions = to_sorted_tuples(
        repaired_df.filter("new_reason IS NULL"), *POSITION_COLUMNS
    )
    assert (
        valid_positions
        and to_sorted_tuples(
            written("retry").filter("raw_json IS NOT NULL"), *POSITION_COLUMNS
        )
        == valid_positions
    )


def test_nonconforming_payloads_are_quarantined_with_raw_json(
    table, written, odd_messages, tmp_path
):
    findings_df = check_conformance(
        odd_messages, table("payload_schemas"), str(tmp_path / "findings")
    )
    nonconforming_df = classify(odd_messages).join(
        findings_df.filter("NOT conforms"), list(POSITION_COLUMNS)
    )
    quarantined_rows = to_sorted_tuples(
        written("findings/conforms=false"), *POSITION_COLUMNS, "raw_json"
    )
    assert quarantined_rows and quarantined_rows == to_sorted_tuples(
        nonconforming_df, *POSITION_COLUMNS, "raw_json"
    )


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(
    spark, table, written, odd_dir, tmp_path
):
    folder = tmp_path / "payments"
    PaymentTable(spark, str(folder)).load(table("txn_history"))
    unchanged_partition = min(folder.glob("event_date=*"))
    initial_files = list_parquet_files(unchanged_partition)
    snapshots = []
    for _ in range(2):
        PaymentTable(spark, str(folder)).merge(
            table("valid_messages"), str(tmp_path / "quarantine")
        )
        snapshots.append((list_parquet_files(folder), written("quarantine").count()))
    assert snapshots[0] == snapshots[1]
    assert list_parquet_files(unchanged_partition) == initial_files
    columns = (
        *PAYMENT_KEYS,
        "amount",
        "source",
        "kafka_timestamp",
        *POSITION_COLUMNS,
        "merge_action",
    )
    assert_matches_sql(
        PaymentTable(spark, str(folder)).read().select(*columns),
        "history_upsert",
        odd_dir,
    )


def test_compaction_routes_duplicates_to_dlq_and_is_idempotent(
    table, written, tmp_path
):
    summary_df = compact(
        table("txn_history"), str(tmp_path / "once"), str(tmp_path / "dlq")
    )
    (resent_count,) = summary_df.agg(F.sum("resent_rows")).first()
    dlq_reasons = to_sorted_tuples(
        decode_outgoing(written("dlq"), "error_reason"), "error_reason"
    )
    assert resent_count and dlq_reasons == [("DUPLICATE_EVENT",)] * resent_count

    rerun_summary_df = compact(
        written("once").drop("event_date"),
        str(tmp_path / "twice"),
        str(tmp_path / "dlq"),
    )
    assert rerun_summary_df.filter("rows_before <> rows_after").isEmpty()
    assert_tables_equal(written("twice"), written("once"))


def test_published_payments_round_trip(spark, table, odd_dir):
    decoded_df = decode_payloads(
        encode_input_messages(spark, odd_dir).withColumnRenamed("value", "raw_json")
    )
    columns = (*POSITION_COLUMNS, *PAYMENT_KEYS, "amount", "source")
    assert_tables_equal(
        decoded_df.filter("key = user_id").select(*columns),
        table("txn_history").select(*columns).distinct(),
    )

"""Regression tests for the physical plan properties that the jobs rely on to scale."""

import pytest
from pyspark.sql import DataFrame

from txnsieve import classify, screen
from txnsieve.catalog import CATALOG
from txnsieve.operators.classification import aggregate_validation_results
from txnsieve.sinks.batches import AppendOnlyTable, MicroBatchState
from txnsieve.streaming.stateful_routing import WatermarkRoutingJob
from txnsieve.streaming.validator import DetailReportJob


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_screen_uses_no_shuffle_or_python_udf(odd_messages, plan_of):
    plan = plan_of(screen(odd_messages))
    assert "Exchange" not in plan and "Python" not in plan


def test_filter_on_validation_result_does_not_reparse_payload(odd_messages, plan_of):
    events = screen(odd_messages)
    assert plan_of(events.filter("error_reason IS NULL")).count("from_json") == plan_of(
        events
    ).count("from_json")


def test_filter_on_source_column_is_pushed_down_to_scan(odd_messages, plan_of):
    assert "EqualTo(kafka_partition,1)" in plan_of(
        screen(odd_messages).filter("kafka_partition = 1")
    )


def test_classify_shuffles_full_messages_once(odd_messages, plan_of):
    assert (
        plan_of(classify(odd_messages).select("raw_json", "route")).count("Exchange")
        == 1
    )


def test_validation_counts_use_partial_aggregation_without_window_functions(
    odd_messages, plan_of
):
    plan = plan_of(aggregate_validation_results(screen(odd_messages)))
    assert (
        plan.count("Exchange") == 1 and "partial_sum" in plan and "Window" not in plan
    )


@pytest.mark.parametrize(
    ("name", "most"),
    [("schema_conformance", 0), ("dlq_review_sample", 0), ("dlq_reprocess", 1)],
)
def test_payload_checkpoint_count_is_bounded(
    spark, odd_dir, odd_messages, monkeypatch, name, most
):
    original_checkpoint = type(odd_messages).checkpoint
    checkpointed_columns = []

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        payload_columns = [
            column for column in ("raw_json", "kafka_value") if column in df.columns
        ]
        # Ignore mostly null columns, which hold only the few payloads being quarantined.
        checkpointed_columns.extend(
            column
            for column in payload_columns
            if df.dropna(subset=column).count() > df.count() / 4
        )
        return original_checkpoint(df)

    monkeypatch.setattr(type(odd_messages), "checkpoint", checkpoint_spy)
    assert CATALOG[name](spark, odd_dir).count() and len(checkpointed_columns) <= most


def test_watermark_computation_does_not_rescan_messages(
    spark, odd_messages, tmp_path, monkeypatch, plan_of
):
    original_save, plans = MicroBatchState.save, []

    def save_spy(state: MicroBatchState, df: DataFrame, batch_id: int) -> DataFrame:
        plans.append(plan_of(df))
        return original_save(state, df, batch_id)

    monkeypatch.setattr(MicroBatchState, "save", save_spy)
    job = WatermarkRoutingJob(spark, str(tmp_path))
    job.process(job.prepare(odd_messages), 0)
    (plan,) = plans
    assert "Window" in plan and "kafka_value" not in plan


def test_batch_numbering_does_not_rescan_aggregates(
    spark, odd_messages, tmp_path, monkeypatch, plan_of
):
    original_append = AppendOnlyTable.append
    plans = {}

    def append_spy(table: AppendOnlyTable, df: DataFrame, batch_id: int) -> None:
        plans[table] = plan_of(df)
        original_append(table, df, batch_id)

    monkeypatch.setattr(AppendOnlyTable, "append", append_spy)
    job = DetailReportJob(spark, str(tmp_path))
    job.process(job.prepare(odd_messages), 0)
    plan = plans[job.details.batches]
    assert "Window" in plan and "FileScan" not in plan


def test_offset_report_prunes_payload_column(spark, odd_dir, plan_of):
    assert "kafka_value" not in plan_of(CATALOG["offset_gaps"](spark, odd_dir))


@pytest.mark.parametrize("name", ["dlq_top_users", "dlq_review_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan_of, name):
    lines = plan_of(CATALOG[name](spark, odd_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_topic_peek_avoids_global_sort(spark, odd_dir, plan_of):
    plan = plan_of(CATALOG["topic_peek"](spark, odd_dir))
    assert plan.count("TakeOrderedAndProject") == 3 and "rangepartitioning" not in plan

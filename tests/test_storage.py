"""Tests for shared storage and the tables that make replays and reruns idempotent."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.building import make_df
from tests.comparing import to_sorted_tuples
from txnsieve.sinks.batches import AppendOnlyTable, MicroBatchState, KeyedTable
from txnsieve.sinks.dated import DatePartitionedTable
from txnsieve.sinks.side_outputs import append_missing, write_new_table
from txnsieve.workspace import Folder, materialize, new_run_path, scratch, shared_root

BASE_SCHEMA = "name string, number int"
DATED_SCHEMA = "name string, number int, day date"
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


def test_runs_and_checkpoints_use_configured_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert new_run_path(spark, "job").startswith(root)
    assert materialize(spark.range(3)).count() == 3
    assert root in spark.sparkContext.getCheckpointDir()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_only_folders_owned_by_current_run_can_be_discarded(spark, folder):
    with pytest.raises(PermissionError):
        (folder / "given").create().discard()
    with scratch(spark, "test") as scratch_folder:
        assert scratch_folder.create().exists()
    assert not scratch_folder.exists()


@pytest.mark.parametrize("split_by", [None, "name"])
def test_micro_batch_append_is_idempotent(spark, folder, split_by):
    table = AppendOnlyTable(folder, BASE_SCHEMA, split_by)
    rows = [("a", 1), ("b", 2)]
    for batch_id, batch in ((0, rows), (0, rows), (1, []), (2, [("a", 3)])):
        table.append(make_df(spark, BASE_SCHEMA, batch), batch_id)
    assert to_sorted_tuples(table.read()) == [("a", 1), ("a", 3), ("b", 2)]


def test_replay_completes_partially_written_micro_batch(spark, folder):
    table = AppendOnlyTable(folder, BASE_SCHEMA, "name")
    table.append(make_df(spark, BASE_SCHEMA, [("a", 1)]), 0)
    table.append(make_df(spark, BASE_SCHEMA, [("a", 1), ("b", 2)]), 0)
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_keyed_table_returns_latest_row_per_key(spark, folder):
    table = KeyedTable(folder, BASE_SCHEMA, ["name"])
    table.upsert(make_df(spark, BASE_SCHEMA, [("a", 1), ("b", 2)]), 9)
    table.upsert(make_df(spark, BASE_SCHEMA, [("a", None)]), 10)
    assert to_sorted_tuples(table.read()) == [("a", None), ("b", 2)]
    assert to_sorted_tuples(table.read(before=10)) == [("a", 1), ("b", 2)]


def test_keyed_table_reads_only_changes_since_last_snapshot(spark, folder, tmp_path):
    table = KeyedTable(folder, BASE_SCHEMA, ["name"])
    for batch_id, rows in (
        (99, [("a", 1), ("b", 1)]),
        (100, [("b", 2), ("c", 2)]),
        (100, []),
    ):
        table.upsert(make_df(spark, BASE_SCHEMA, rows), batch_id)
    assert to_sorted_tuples(table.read(before=100)) == [("a", 1), ("b", 1)]
    (tmp_path / "changes" / "micro_batch=99" / "made-up.parquet").write_text(
        "reading this would fail"
    )
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 2), ("c", 2)]

    table.upsert(make_df(spark, BASE_SCHEMA, [("c", 3)]), 101)
    assert (folder / "changes").names() == ["micro_batch=101"]
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert to_sorted_tuples(
        table.read(only=make_df(spark, BASE_SCHEMA, [("c", 0), ("c", 0), ("d", 0)]))
    ) == [("c", 3)]


def test_prune_preserves_other_partitions_and_batches_from_previous_runs(spark, folder):
    AppendOnlyTable(folder, BASE_SCHEMA, "name").append(
        make_df(spark, BASE_SCHEMA, [("a", 0)]), 0
    )
    table = AppendOnlyTable(folder, BASE_SCHEMA, "name")
    for batch_id in (1, 2):
        table.append(
            make_df(spark, BASE_SCHEMA, [("a", batch_id), ("b", batch_id)]), batch_id
        )
    table.prune(before=2, split="a")
    assert to_sorted_tuples(table.read()) == [("a", 0), ("a", 2), ("b", 1), ("b", 2)]


def test_replayed_micro_batch_reads_same_prior_state(spark, folder):
    state = MicroBatchState(folder, BASE_SCHEMA)
    assert to_sorted_tuples(state.before(0)) == []
    for batch_id in (0, 1, 2, 10):
        state.save(make_df(spark, BASE_SCHEMA, [("a", batch_id)]), batch_id)
    restored_state = MicroBatchState(folder, BASE_SCHEMA)
    assert to_sorted_tuples(restored_state.before(10)) == [("a", 2)]
    assert to_sorted_tuples(restored_state.latest()) == [("a", 10)]
    assert len(folder.names()) == 2


def test_upsert_rewrites_only_affected_partitions(spark, folder, tmp_path):
    table = DatePartitionedTable(folder, DATED_SCHEMA, "day")
    table.replace_dates(
        make_df(
            spark,
            DATED_SCHEMA,
            [("a", 1, MONDAY), ("b", 2, TUESDAY), ("c", 3, TUESDAY)],
        )
    )
    monday_files = set((tmp_path / f"day={MONDAY}").iterdir())
    table.upsert(make_df(spark, DATED_SCHEMA, [("b", 20, TUESDAY)]), ["name"])
    assert to_sorted_tuples(table.read()) == [
        ("a", 1, MONDAY),
        ("b", 20, TUESDAY),
        ("c", 3, TUESDAY),
    ]
    assert set((tmp_path / f"day={MONDAY}").iterdir()) == monday_files


def test_upsert_exceeding_max_listed_dates_preserves_intermediate_partitions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("txnsieve.sinks.dated.MAX_LISTED_DATES", 1)
    table = DatePartitionedTable(folder, DATED_SCHEMA, "day")
    wednesday = date(2026, 3, 4)
    table.replace_dates(
        make_df(spark, DATED_SCHEMA, [("a", 1, MONDAY), ("b", 2, TUESDAY)])
    )
    table.upsert(
        make_df(spark, DATED_SCHEMA, [("a", 10, MONDAY), ("c", 30, wednesday)]),
        ["name"],
    )
    assert to_sorted_tuples(table.read()) == [
        ("a", 10, MONDAY),
        ("b", 2, TUESDAY),
        ("c", 30, wednesday),
    ]


def test_replace_dates_backs_up_partitions_from_previous_runs(spark, folder, tmp_path):
    for number in (1, 2):
        DatePartitionedTable(folder, DATED_SCHEMA, "day").replace_dates(
            make_df(spark, DATED_SCHEMA, [("a", number, MONDAY)])
        )
    assert to_sorted_tuples(
        DatePartitionedTable(folder, DATED_SCHEMA, "day").read()
    ) == [("a", 2, MONDAY)]
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert to_sorted_tuples(spark.read.parquet(str(backup_dir))) == [("a", 1, MONDAY)]


@pytest.mark.parametrize("moves_before_crash", [0, 1, 2, 3])
def test_opening_table_completes_interrupted_partition_replacement(
    spark, folder, moves_before_crash
):
    DatePartitionedTable(folder, DATED_SCHEMA, "day").replace_dates(
        make_df(spark, DATED_SCHEMA, [("a", 1, MONDAY), ("b", 1, TUESDAY)])
    )
    new_rows = [("a", 2, MONDAY), ("b", 2, TUESDAY)]
    original_move_to = Folder.move_to
    moves = []

    def move_or_fail(source: Folder, target: Folder) -> Folder:
        if len(moves) == moves_before_crash:
            raise OSError("planned failure")
        moves.append(target)
        return original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="planned failure"
    ):
        patch.setattr(Folder, "move_to", move_or_fail)
        DatePartitionedTable(folder, DATED_SCHEMA, "day").replace_dates(
            make_df(spark, DATED_SCHEMA, new_rows)
        )
    assert (
        to_sorted_tuples(DatePartitionedTable(folder, DATED_SCHEMA, "day").read())
        == new_rows
    )


def test_append_missing_writes_only_new_keys(spark, tmp_path):
    path = str(tmp_path / "side")
    append_missing(make_df(spark, BASE_SCHEMA, [("a", 1)]), path, ["name"])
    append_missing(make_df(spark, BASE_SCHEMA, [("a", 9), ("b", 2)]), path, ["name"])
    assert to_sorted_tuples(spark.read.parquet(path)) == [("a", 1), ("b", 2)]


def test_write_new_table_raises_on_existing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_new_table(make_df(spark, BASE_SCHEMA, [("a", 1)]), str(tmp_path))

"""Idempotent sinks that store each micro-batch exactly once, even when it is replayed.

Each micro-batch is written to a hidden staging directory and committed by rename, so readers never see
a partial directory. If an earlier attempt already created the target, the staged copy is discarded.
"""

import posixpath
from collections import defaultdict, deque
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from txnsieve.operators.lookup import LookupTable
from txnsieve.sinks.side_outputs import empty_dataframe
from txnsieve.workspace import Folder

BATCHES_PER_SNAPSHOT = 100

_MAX_BATCH_ID = 2**63 - 1


def _batch_dir_name(batch_id: int) -> str:
    return f"micro_batch={batch_id}"


def is_batch_committed(folder: Folder, batch_id: int) -> bool:
    """Return whether the micro-batch has been committed to `folder`."""
    return (folder / _batch_dir_name(batch_id)).exists()


def write_batch_idempotent(
    writer: DataFrameWriter,
    folder: Folder,
    batch_id: int,
    split_by: str | Sequence[str] | None = None,
) -> list[Folder]:
    """Save a micro-batch to `[<split_by>=<value>/...]micro_batch=<id>` below `folder`, except where it already is.

    It is computed in any case, because a stateful stream commits its state by being read. Returns the
    folders that this call made.
    """
    partition_columns = (
        [split_by] if isinstance(split_by, str) else list(split_by or ())
    )
    staging_dir = folder.fresh("_attempt")
    try:
        writer.save(staging_dir.path, partitionBy=partition_columns)
        partitions = [(staging_dir, folder)]
        for _ in partition_columns:
            partitions = [
                (staged / name, parent / name)
                for staged, parent in partitions
                for name in staged.names()
            ]
        moves = [
            (staged, parent / _batch_dir_name(batch_id))
            for staged, parent in partitions
        ]
        return [
            staged.move_to(target) for staged, target in moves if not target.exists()
        ]
    finally:
        staging_dir.discard()


class AppendOnlyTable:
    """An append-only Parquet table that writes each micro-batch with `write_batch_idempotent`."""

    def __init__(
        self, folder: Folder, schema: str, split_by: str | None = None
    ) -> None:
        self.folder = folder.create()
        self.schema = StructType.fromDDL(schema)
        self.split_by = split_by
        self.last_appended = -_MAX_BATCH_ID
        self._made_in_this_run: defaultdict[str, deque[tuple[int, Folder]]] = (
            defaultdict(deque)
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, projected to the table's columns, unless it is already committed."""
        writer = df.select(*self.schema.names).write.format("parquet")
        for batch_dir in write_batch_idempotent(
            writer, self.folder, batch_id, self.split_by
        ):
            self._made_in_this_run[posixpath.dirname(batch_dir.path)].append(
                (batch_id, batch_dir)
            )
        self.last_appended = batch_id

    def prune(self, before: int = _MAX_BATCH_ID, split: str | None = None) -> None:
        """Delete micro-batches older than `before` from the table or one partition, if this run wrote them."""
        written_batches = self._made_in_this_run[self._folder_of(split).path]
        while written_batches and written_batches[0][0] < before:
            written_batches.popleft()[1].discard()

    def read(self, with_batch_id: bool = False) -> DataFrame:
        """Read all committed rows, optionally including the `micro_batch` column."""
        schema = StructType(list(self.schema)).add("micro_batch", "long")
        df = self.folder.spark.read.schema(schema).parquet(self.folder.path)
        return df.select(*(schema if with_batch_id else self.schema).names)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one micro-batch without listing the others. Requires a table without `split_by`."""
        return self.folder.spark.read.schema(self.schema).parquet(
            f"{self.folder.path}/{_batch_dir_name(batch_id)}"
        )

    def follow(self, split: str | None = None) -> DataFrame:
        """Read the table, or one partition, as a stream that delivers complete micro-batches in order."""
        folder = self._folder_of(split).create()
        file_schema = StructType(
            [field for field in self.schema if field.name != self.split_by]
        )
        return (
            folder.spark.readStream.schema(file_schema)
            .option("recursiveFileLookup", True)
            .parquet(folder.path)
        )

    def _folder_of(self, split: str | None) -> Folder:
        return (
            self.folder / f"{self.split_by}={split}" if self.split_by else self.folder
        )


class MicroBatchState:
    """A state table versioned by micro-batch.

    Each micro-batch starts from the state its predecessor saved, so a replay never double-counts.
    Spark joins and aggregates the state like any other table, with no per-key state function.
    """

    def __init__(self, folder: Folder, schema: str) -> None:
        self._folder = folder.create()
        self._schema = StructType.fromDDL(schema)
        self._saved_in_this_run: list[Folder] = []

    def is_saved(self, batch_id: int) -> bool:
        """Return whether the state after this micro-batch has been saved."""
        return is_batch_committed(self._folder, batch_id)

    def last_saved_before(self, batch_id: int) -> int | None:
        """Return the ID of the latest micro-batch before `batch_id` that saved state, or None."""
        saved_ids = (int(name.partition("=")[2]) for name in self._folder.names())
        return max(
            (saved_id for saved_id in saved_ids if saved_id < batch_id), default=None
        )

    def before(self, batch_id: int) -> DataFrame:
        """Return the latest state saved before `batch_id`, or an empty DataFrame if there is none."""
        previous_id = self.last_saved_before(batch_id)
        if previous_id is None:
            return empty_dataframe(self._folder.spark, self._schema)
        return self._read(self._folder / _batch_dir_name(previous_id))

    def latest(self) -> DataFrame:
        return self.before(_MAX_BATCH_ID)

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save the state after a micro-batch and read it back from storage."""
        version_dir = self._folder / _batch_dir_name(batch_id)
        if not version_dir.exists():
            staging_dir = self._folder.fresh("_attempt")
            df.select(*self._schema.names).write.parquet(staging_dir.path)
            self._saved_in_this_run.append(staging_dir.move_to(version_dir))
        # Only the current micro-batch can be replayed, and it only needs the previous version.
        while len(self._saved_in_this_run) > 2:
            self._saved_in_this_run.pop(0).discard()
        return self._read(version_dir)

    def _read(self, version_dir: Folder) -> DataFrame:
        return version_dir.spark.read.schema(self._schema).parquet(version_dir.path)


class KeyedTable:
    """A merge-on-read table of the latest row per key, for updates spread across the whole table.

    An upsert writes only the changed rows, plus a periodic full snapshot. A read merges the latest
    snapshot with subsequent changes, and older changes are pruned. Write cost therefore rarely depends
    on table size, and read cost does not grow with table history.
    """

    def __init__(self, folder: Folder, schema: str, keys: Sequence[str]) -> None:
        self._changes = AppendOnlyTable(folder / "changes", schema)
        self._snapshots = MicroBatchState(folder / "snapshots", schema)
        self._keys = list(keys)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. `df` must contain one row per key."""
        self._changes.append(df, batch_id)
        if (snapshot_id := self._snapshots.last_saved_before(batch_id)) is not None:
            self._changes.prune(before=snapshot_id + 1)
        if batch_id > 0 and batch_id % BATCHES_PER_SNAPSHOT == 0:
            self._snapshots.save(self.read(before=batch_id + 1), batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given micro-batch."""
        return self._changes.read_batch(batch_id)

    def read(
        self, before: int = _MAX_BATCH_ID, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as of the start of micro-batch `before` and filtered to the keys in `only`."""
        batch_id_col = col("micro_batch")
        versions = self._changes.read(with_batch_id=True).filter(batch_id_col < before)
        snapshot_id = self._snapshots.last_saved_before(before)
        if snapshot_id is not None:
            snapshot = self._snapshots.before(before).withColumn(
                "micro_batch", lit(snapshot_id)
            )
            versions = versions.filter(batch_id_col > snapshot_id).unionByName(snapshot)
        if only is not None:
            key_lookup = LookupTable(only.select(*self._keys).distinct(), self._keys)
            versions = key_lookup.join(versions, "left_semi", spread_by=["micro_batch"])
        value_columns = [
            name for name in self._changes.schema.names if name not in self._keys
        ]
        latest = max_by(struct(*value_columns), batch_id_col).alias("_latest")
        return (
            versions.groupBy(*self._keys).agg(latest).select(*self._keys, "_latest.*")
        )


def merge_batch_aggregates(
    existing: DataFrame,
    updates: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge a micro-batch's partial aggregates into the existing ones, using one aggregate function per column.

    Each row records the last `micro_batch` that updated it, which makes replays idempotent.
    """
    already_merged = existing.filter(col("micro_batch") >= batch_id)
    pending = updates.join(already_merged, list(keys), "left_anti").withColumn(
        "micro_batch", lit(batch_id)
    )
    combined = pending.unionByName(existing.select(*pending.columns))
    return combined.groupBy(*keys).agg(
        *[
            func(name).alias(name)
            for name, func in {**agg_funcs, "micro_batch": F.max}.items()
        ]
    )

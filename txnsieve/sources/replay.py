"""Replay a stored table as a stream, in time order and with a row limit per trigger.

Spark's file source does not order files by their contents, so the table is first partitioned into time
slices, which are moved one at a time into the stream's input directory:

    waiting/round=<r>/slice=<s>  ->  playing/<r>-<s>  ->  played/<r>-<s>

Each move is a single rename regardless of the slice's file count, and the three directories hold all
replay state. Rows added to the table since the last start are staged as a new round of slices.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    percentile,
    pmod,
    split,
    when,
)
from pyspark.sql.types import StructType

from txnsieve.config import DEFAULT_POLICY
from txnsieve.functions.times import period_number
from txnsieve.operators.lookup import LookupTable
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.workspace import Folder, materialize

ROWS_PER_CORE_AND_TRIGGER = 1_000_000
MIN_ROWS_PER_FILE = 10_000
MAX_ROWS_PER_FILE = 1_000_000


class Playback:
    """An iterable over the slices staged under `folder`, for the jobs of one working directory.

    Each step releases one slice and yields the stream, which must be fully consumed before the next
    step. A slice interrupted by `break` or a failure is yielded again when iteration restarts, and
    each reader's checkpoint determines whether it still needs processing.
    """

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self._waiting, self._playing, self._played = (
            folder / name for name in ("waiting", "playing", "played")
        )
        reader = folder.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        self._stream = reader.parquet(self._playing.create().path)
        self._released: set[tuple[int, int]] = set()

    def __iter__(self) -> Iterator[DataFrame]:
        round_ids = _list_partition_values(self._waiting)
        pending = [
            (round_id, slice_id)
            for round_id in round_ids
            for slice_id in _list_partition_values(self._waiting / f"round={round_id}")
        ]
        if self._playing.names() or not pending:
            yield self._stream
        for round_id, slice_id in pending:
            (self._waiting / f"round={round_id}" / f"slice={slice_id}").move_to(
                self._playing / f"{round_id}-{slice_id}"
            )
            self._released.add((round_id, slice_id))
            yield self._stream
            # Keep the latest slice in place, because a restarted stream looks up the files of its last micro-batch.
            for name in set(self._playing.names()) - {f"{round_id}-{slice_id}"}:
                (self._playing / name).move_to(self._played / name)

    def backlog(self) -> int:
        """Return the number of rows not yet released."""
        return sum(
            row_count
            for slice_key, row_count in self._sizes.items()
            if slice_key not in self._released
        )

    @cached_property
    def _sizes(self) -> dict[tuple[int, int], int]:
        df = self._waiting.spark.read.schema("round int, slice int").parquet(
            self._waiting.create().path
        )
        return {
            (round_id, slice_id): count
            for round_id, slice_id, count in df.groupBy("round", "slice")
            .count()
            .collect()
        }


@dataclass(frozen=True)
class Replay:
    """Configuration for splitting a table into micro-batches.

    Attributes:
        max_rows_per_trigger: soft limit on rows per micro-batch; the default scales with cluster size.
        min_triggers: minimum number of micro-batches, so that even a short replay records its progress.
        period_seconds: period length. Rows in the same period always share a slice, even if that exceeds the limit.
        time_column: column used to order the rows.
        identity: unique key columns, used to detect new rows and to distribute a slice across files.
    """

    max_rows_per_trigger: int | None = None
    min_triggers: int = 2
    period_seconds: int = DEFAULT_POLICY.batch_seconds
    time_column: str = "kafka_timestamp"
    identity: Sequence[str] = POSITION_COLUMNS

    def stage(self, df: DataFrame, path: str) -> Playback:
        """Write slices for the rows of `df` not yet staged at `path`, and return a `Playback` over all slices."""
        folder = Folder(df.sparkSession, path)
        round_count = len((folder / "waiting").names())
        new_rows = df
        if round_count:
            staged = (
                folder.spark.read.schema(df.schema)
                .option("recursiveFileLookup", True)
                .parquet(folder.path)
            )
            new_keys = df.select(*self.identity).join(
                staged, list(self.identity), "left_anti"
            )
            key_lookup = LookupTable(materialize(new_keys), self.identity)
            if not key_lookup.size.rows:
                return Playback(folder, df.schema)
            new_rows = key_lookup.join(df, "left_semi", spread_by=self.identity)
        staging_dir = folder.fresh("_draft")
        self._write_slices(new_rows, staging_dir)
        staging_dir.move_to(folder / "waiting" / f"round={round_count}")
        return Playback(folder, df.schema)

    def _write_slices(self, df: DataFrame, target: Folder) -> None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        row_count = df.count()
        limit = self.max_rows_per_trigger or cores * ROWS_PER_CORE_AND_TRIGGER
        slice_count = max(self.min_triggers, math.ceil(row_count / limit))
        # Target one file per core, but avoid small files, and oversized ones if the cluster has not scaled up yet.
        rows_per_slice = row_count // slice_count
        files_per_slice = max(
            1,
            min(cores, rows_per_slice // MIN_ROWS_PER_FILE),
            rows_per_slice // MAX_ROWS_PER_FILE,
        )

        period = period_number(self.time_column, self.period_seconds)
        boundaries = _compute_slice_boundaries(df, period, slice_count)
        partition_id = col("slice") * files_per_slice + pmod(
            F.hash(*self.identity), files_per_slice
        )
        sliced = df.withColumn("slice", _count_boundaries_below(period, boundaries))
        repartitioned = sliced.repartitionById(
            (len(boundaries) + 1) * files_per_slice, partition_id
        )
        repartitioned.write.partitionBy("slice").parquet(target.path)


def _list_partition_values(folder: Folder) -> list[int]:
    """Return the sorted values of the `<column>=<number>` partition directories in `folder`."""
    return sorted(int(name.partition("=")[2]) for name in folder.names())


def _compute_slice_boundaries(
    df: DataFrame, period: Column, slice_count: int
) -> list[int]:
    """Return the last period (inclusive upper bound) of every slice except the final one."""
    if slice_count == 1:
        return []
    quantiles = [i / slice_count for i in range(1, slice_count)]
    # The histogram has one row per period, so it scales with the time range rather than the data volume.
    histogram = df.groupBy(period.alias("period")).count()
    (boundaries,) = histogram.agg(percentile("period", quantiles, col("count"))).first()
    return sorted({math.floor(boundary) for boundary in boundaries or []})


def _count_boundaries_below(period: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending `boundaries` below `period` using binary search over a constant array."""
    if not boundaries:
        return lit(0)
    boundary_array = split(lit(" ".join(map(str, boundaries))), " ").cast(
        "array<bigint>"
    )
    strides = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance_search(count: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, count + stride - 1) < period, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance_search)

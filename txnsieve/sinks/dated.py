"""A date-partitioned Parquet table that supports overwriting whole partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, unix_date
from pyspark.sql.types import StructType

from txnsieve.workspace import Folder

MAX_LISTED_DATES = 10_000


class DatePartitionedTable:
    """A table partitioned by `date_column` and subpartitioned by `then_by`. Concurrent writers are not supported.

    Spark's partition overwrite deletes a directory before moving the new one in, so a crash in between
    loses rows. This class stages the new partitions completely first, finishes an interrupted swap when
    the table is next opened, and keeps partitions written by earlier runs under `_replaced`.
    """

    def __init__(
        self, folder: Folder, schema: str, date_column: str, then_by: Sequence[str] = ()
    ) -> None:
        self.folder = folder.create()
        self.schema = StructType.fromDDL(schema)
        self.date_column = date_column
        self._splits = [date_column, *then_by]
        self._placed: dict[str, Folder] = {}
        self._pending = folder / "_pending"
        for name in self._pending.names():
            if (self._pending / name / "_SUCCESS").exists():
                self._swap_in(self._pending / name)

    def read(self) -> DataFrame:
        return (
            self.folder.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(*self.schema.names)
        )

    def is_date_of(self, df: DataFrame) -> Column:
        """Build a predicate matching the dates in `df`. Applied to `read()`, it prunes all other partitions.

        Above `MAX_LISTED_DATES` dates, falls back to a range predicate that also matches the dates in between.
        """
        day = unix_date(self.date_column)
        distinct_days = F.slice(collect_set(day), 1, MAX_LISTED_DATES + 1)
        days, min_day, max_day = df.agg(distinct_days, F.min(day), F.max(day)).first()
        return (
            day.isin(days)
            if len(days) <= MAX_LISTED_DATES
            else day.between(min_day, max_day)
        )

    def replace_dates(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the date partitions present in `df`, leaving all others untouched.

        `regroup` rebalances into a few evenly sized files. The shuffle is worthwhile when each task holds many dates.
        """
        output = df.select(*self.schema.names)
        if regroup:
            output = output.hint("rebalance", *self._splits)
        staging_dir = self._pending.fresh("draft")
        output.write.parquet(staging_dir.path, partitionBy=self._splits)
        self._swap_in(staging_dir)
        staging_dir.discard()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert `df`, replacing existing rows with the same keys. `df` is evaluated three times."""
        unchanged = (
            self.read()
            .filter(self.is_date_of(df))
            .join(df.select(*keys), list(keys), "left_anti")
        )
        self.replace_dates(unchanged.unionByName(df.select(*self.schema.names)))

    def _swap_in(self, staging_dir: Folder) -> None:
        backup_dir = (self.folder / "_replaced").fresh("dates")
        for name in staging_dir.names():
            partition_dir = self._placed.get(name, self.folder / name)
            if partition_dir.is_own:
                partition_dir.discard()
            elif partition_dir.exists():
                partition_dir.move_to(backup_dir / name)
            self._placed[name] = (staging_dir / name).move_to(self.folder / name)

"""Read corpus tables from a data directory and materialize intermediate tables that survive executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from txnsieve.operators.lookup import LookupTable
from txnsieve.sources.tables import table_path
from txnsieve.workspace import Folder, shared_root

_SMALL_SPLIT_BYTES = 4 * 1024 * 1024
_GRAPH_BROADCAST_BYTES = 256 * 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table of texts, repartitioning it only if it is too small to give every core an input split."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if Folder(spark, path).size() < num_cores * _SMALL_SPLIT_BYTES
        else df
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (`item_id`, `text`) that must not leak into training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for stages that are compute-heavy relative to their data size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, work_dir: Folder | None = None) -> DataFrame:
    """Write `df` to a compressed Parquet table, clean up its shuffle files, and read it back.

    The table is stored in `work_dir` and deleted with it. Without `work_dir` it stays in the session's shared
    directory, for results that are read after the operator has returned.
    """
    spark = df.sparkSession
    path = (work_dir or Folder(spark, shared_root(spark))).fresh("table").path
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def graph_lookup(df: DataFrame, join_keys: Sequence[str]) -> LookupTable:
    """Build a skew-resistant lookup of buckets, hubs or components. These grow with the corpus, so are rarely broadcast."""
    return LookupTable(df, join_keys, max_broadcast_bytes=_GRAPH_BROADCAST_BYTES)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

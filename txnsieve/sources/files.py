"""Streaming file sources. The checkpoint tracks processed files, and new files are picked up as they arrive."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from txnsieve.schemas import MESSAGE_SCHEMA
from txnsieve.workspace import Folder

FILES_PER_TRIGGER = 1_000


def stream_archived_messages(
    spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Stream archived topic messages directly from their Parquet files, in no particular order.

    No data is copied, but a batch may span micro-batches. Use `Replay` for complete batches by arrival time.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(path)
    # A plain path must be a directory, but a glob with one alternative can also match a single file.
    parent, name = posixpath.split(path.rstrip("/"))
    pattern = posixpath.join(parent, "{" + name + "}")
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(pattern)
    )


def stream_json_lines(
    spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the files in a directory with one row per line.

    Lines are read as text because Spark's JSON reader would expand a top-level array into multiple records.
    """
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(
        path
    )

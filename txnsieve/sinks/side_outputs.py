"""Plain Parquet outputs of batch jobs: result tables, quarantine tables and other side outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from txnsieve.workspace import Folder


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if Folder(spark, path).exists()
        else empty_dataframe(spark, schema)
    )


def append_missing(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append only rows whose `keys` are not already at `path`, making reruns idempotent."""
    existing = read_or_empty(df.sparkSession, path, df.schema)
    df.join(existing.select(*keys), list(keys), "left_anti").write.parquet(
        path, mode="append"
    )


def write_new_table(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write a new table and read it back from storage. Fails if `path` already exists."""
    df.write.parquet(path, partitionBy=split_by)
    return read_or_empty(df.sparkSession, path, df.schema).select(*df.columns)

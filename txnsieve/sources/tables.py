"""Readers for the tables in a data directory, each stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnsieve.config import DLQ_TOPIC, INPUT_TOPIC, VALID_TOPIC
from txnsieve.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS, TABLE_SCHEMAS

# Maps each topic to its archive table.
TOPIC_TABLES = {
    INPUT_TOPIC: "txn_messages",
    VALID_TOPIC: "valid_messages",
    DLQ_TOPIC: "dlq_messages",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived topic at `path`, dropping any extra partition columns."""
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .parquet(path)
        .select(*StructType.fromDDL(MESSAGE_SCHEMA).names)
    )


def read_payloads(
    spark: SparkSession, data_dir: str, name: str = "txn_messages"
) -> DataFrame:
    """Read an archived topic, partitioned for payload parsing.

    Parsing costs far more than reading, so an archive with too few input splits to use the available
    cores is repartitioned first. Larger archives are parsed without a shuffle.
    """
    messages = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return (
        messages.repartition(cores, *POSITION_COLUMNS)
        if messages.rdd.getNumPartitions() * 2 < cores
        else messages
    )


def read_output_topics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the archived valid and dead-letter topics, partitioned for parsing."""
    return read_payloads(spark, data_dir, "valid_messages"), read_payloads(
        spark, data_dir, "dlq_messages"
    )


def read_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all three archived topics, keyed by Kafka topic name."""
    return {
        topic: read_table(spark, data_dir, name) for topic, name in TOPIC_TABLES.items()
    }

"""Archive raw Kafka topics before the broker's retention policy deletes their messages."""

from collections.abc import Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from txnsieve.functions.times import utc_date
from txnsieve.schemas import MESSAGE_SCHEMA
from txnsieve.sinks.batches import write_batch_idempotent
from txnsieve.streaming.job import MicroBatchJob
from txnsieve.workspace import Folder

# Archiving needs no parsing or shuffle, so a trigger can handle far more messages than in the validator.
ARCHIVE_MESSAGES_PER_TRIGGER = 10_000_000


class TopicArchiveJob(MicroBatchJob):
    """Appends raw messages to `<path>/messages`, partitioned by `topic` and UTC arrival date.

    Messages are not decoded and existing files are never rewritten: a late message is written to a new
    file in its date partition. Each topic's directory can be read as an archive on its own.
    """

    @cached_property
    def _messages(self) -> Folder:
        return (self.folder / "messages").create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("arrival_date", utc_date("kafka_timestamp"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        write_batch_idempotent(
            batch_df.write.format("parquet"),
            self._messages,
            batch_id,
            split_by=["topic", "arrival_date"],
        )

    def result(self) -> DataFrame:
        schema = StructType.fromDDL(
            f"{MESSAGE_SCHEMA}, topic string, arrival_date date"
        )
        return (
            self.spark.read.schema(schema)
            .parquet(self._messages.path)
            .select(*schema.names)
        )


def with_topic_names(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the messages of several topics, adding the source topic's name as a `topic` column."""
    columns = StructType.fromDDL(MESSAGE_SCHEMA).names
    topic_dfs = [
        messages.select(*columns, lit(name).alias("topic"))
        for name, messages in topics.items()
    ]
    return reduce(DataFrame.union, topic_dfs)


def archive_topics(
    spark: SparkSession, topics: Mapping[str, DataFrame], path: str
) -> DataFrame:
    """Append messages received since the last run to the archive at `path` and return the full archive.

    Every run on a `path` must pass the same topics in the same order, since the checkpoint depends on that order.
    """
    job = TopicArchiveJob(spark, path)
    job.start(with_topic_names(topics)).finish()
    return job.result()

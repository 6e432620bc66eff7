"""Kafka source for batch and streaming reads. Requires Spark's `spark-sql-kafka-0-10` package on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnsieve.config import INPUT_TOPIC, MESSAGES_PER_TRIGGER
from txnsieve.operators.classification import with_wall_clock

CONNECTOR = "kafka"


def as_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the archived message schema."""
    column_types = {
        "offset": "bigint",
        "partition": "int",
        "timestamp": "timestamp",
        "key": "string",
        "value": "binary",
    }
    return records.select(
        *[
            col(name).cast(data_type).alias(f"kafka_{name}")
            for name, data_type in column_types.items()
        ]
    )


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka topic read from the earliest offset. Expired or nonexistent offsets are skipped.

    Attributes:
        max_messages_per_trigger: maximum messages per micro-batch, across all partitions.
        extra_options: additional connector options, such as security settings or a `startingOffsets` override.
    """

    bootstrap_servers: str
    topic: str = INPUT_TOPIC
    max_messages_per_trigger: int = MESSAGES_PER_TRIGGER
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.extra_options,
        }

    def read(self, spark: SparkSession, limit: int | None = None) -> DataFrame:
        """Read the topic's current contents. If `limit` is set, each partition reader stops after that many messages."""
        records = spark.read.load(format=CONNECTOR, **self.options())
        return as_messages(records if limit is None else records.limit(limit))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, treating each micro-batch as one batch with a wall-clock batch time."""
        options = {
            "maxOffsetsPerTrigger": str(self.max_messages_per_trigger),
            **self.options(),
        }
        return with_wall_clock(
            as_messages(spark.readStream.load(format=CONNECTOR, **options))
        )

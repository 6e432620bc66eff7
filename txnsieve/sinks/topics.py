"""Output topics that batch jobs read and append to, backed by Kafka or an archive."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    pmod,
    struct,
    zeroifnull,
)

from txnsieve.operators.lookup import LookupTable
from txnsieve.operators.running import offset_block, with_running_aggregates, total
from txnsieve.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS
from txnsieve.sinks.batches import AppendOnlyTable
from txnsieve.sinks.outputs import KafkaOutputs
from txnsieve.workspace import Folder, cached


class Topic(Protocol):
    """The topic interface required by batch jobs."""

    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""

    def append(self, messages: DataFrame) -> None:
        """Append messages, each with its source partition and offset, `key` and `value`. Existing ones are unchanged."""


@dataclass(frozen=True)
class LiveTopic:
    """The topic `name` on a Kafka broker."""

    broker: KafkaOutputs
    name: str

    def read(self) -> DataFrame:
        return self.broker.read_topic(self.name)

    def append(self, messages: DataFrame) -> None:
        self.broker.publish(
            messages.select(lit(self.name).alias("topic"), "key", "value")
        )


class ArchivedTopic:
    """A topic backed by a read-only `archive`, with appends stored in `folder`. Concurrent writers are not supported.

    Each append is atomic. As in Kafka, new messages with the same key go to the same partition
    and are assigned that partition's next offsets.
    """

    def __init__(self, archive: DataFrame, folder: Folder) -> None:
        self._archive = archive
        self._additions = AppendOnlyTable(folder, MESSAGE_SCHEMA)

    def read(self) -> DataFrame:
        return self._archive.unionByName(self._additions.read())

    def additions(self) -> DataFrame:
        """Return only the appended messages, each with its 1-based `append_number`."""
        return self._additions.read(with_batch_id=True).withColumnRenamed(
            "micro_batch", "append_number"
        )

    def append(self, messages: DataFrame) -> None:
        end_offsets = (
            self.read()
            .groupBy("kafka_partition")
            .agg((F.max("kafka_offset") + 1).alias("end_offset"))
        )
        with cached(end_offsets), cached(
            messages.select(struct(*POSITION_COLUMNS).alias("origin"), "key", "value")
        ) as records:
            (partition_count,) = end_offsets.agg(
                greatest(F.max("kafka_partition") + 1, lit(1))
            ).first()
            numbered = with_running_aggregates(
                records.withColumn(
                    "kafka_partition", pmod(F.hash("key"), partition_count)
                ),
                keys=["kafka_partition"],
                order=["origin"],
                block=struct(
                    "origin.kafka_partition", offset_block("origin.kafka_offset")
                ),
                before={"ahead": total(lit(1))},
            )
            kafka_columns = {
                "kafka_offset": zeroifnull("end_offset") + col("ahead"),
                "kafka_timestamp": current_timestamp(),
                "kafka_key": col("key"),
                "kafka_value": col("value").cast("binary"),
            }
            joined = LookupTable(end_offsets, ["kafka_partition"]).join(
                numbered, "left", spread_by=["origin"]
            )
            self._additions.append(
                joined.withColumns(kafka_columns),
                len(self._additions.folder.names()) + 1,
            )

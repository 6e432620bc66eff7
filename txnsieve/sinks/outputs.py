"""File and Kafka sinks for the valid and dead-letter outputs.

Both accept rows with a `route`, a `key` and a JSON `value`, and write the two routes in a single pass.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from txnsieve.config import DLQ_ROUTE, DLQ_TOPIC, VALID_ROUTE, VALID_TOPIC
from txnsieve.functions.json_text import decode_utf8
from txnsieve.operators.decoding import with_json_fields
from txnsieve.operators.routing import topic_for_route
from txnsieve.schemas import SINK_FIELDS, to_ddl
from txnsieve.sinks.batches import is_batch_committed, write_batch_idempotent
from txnsieve.sources.kafka import CONNECTOR, KafkaSource
from txnsieve.workspace import Folder


class RoutingSink(Protocol):
    """The sink interface required by routing jobs."""

    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of outgoing messages."""

    def has_received(self, batch_id: int) -> bool:
        """Return whether the sink is known to contain messages from this micro-batch."""

    def read(self, fields: Mapping[str, str] = SINK_FIELDS) -> DataFrame:
        """Read both outputs, returning the given JSON fields as typed columns along with the `route`."""


class FileRoutingSink:
    """A JSON Lines sink partitioned into `route=valid` and `route=dlq`. Writes are exactly-once, even on replay."""

    def __init__(self, folder: Folder, compression: str = "snappy") -> None:
        self.folder = folder.create()
        self._compression = compression

    def send(self, messages: DataFrame, batch_id: int) -> None:
        writer = (
            messages.select("route", "value")
            .write.format("text")
            .option("compression", self._compression)
        )
        write_batch_idempotent(writer, self.folder, batch_id, split_by="route")

    def has_received(self, batch_id: int) -> bool:
        return any(
            is_batch_committed(self.folder / f"route={route}", batch_id)
            for route in (VALID_ROUTE, DLQ_ROUTE)
        )

    def read(self, fields: Mapping[str, str] = SINK_FIELDS) -> DataFrame:
        reader = self.folder.spark.read.schema(to_ddl({**fields, "route": "string"}))
        return reader.json(self.folder.path, mode="FAILFAST").select(*fields, "route")


@dataclass(frozen=True)
class KafkaOutputs:
    """An at-least-once sink for two Kafka topics. The source partition and offset in each value identify duplicates."""

    spark: SparkSession
    bootstrap_servers: str
    valid_topic: str = VALID_TOPIC
    dlq_topic: str = DLQ_TOPIC
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.extra_options}

    def records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka connector records, each with its destination topic."""
        return messages.select(
            topic_for_route(self.valid_topic, self.dlq_topic), "key", "value"
        )

    def send(self, messages: DataFrame, batch_id: int) -> None:
        self.publish(self.records(messages))

    def has_received(self, batch_id: int) -> bool:
        """Return False, because Kafka topics do not track micro-batch IDs."""
        return False

    def publish(self, records: DataFrame) -> None:
        """Write rows of `topic`, `key` and `value` to the broker."""
        records.write.save(format=CONNECTOR, mode="append", **self.options())

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.records(messages)
            .writeStream.format(CONNECTOR)
            .options(**self.options())
        )

    def read_topic(self, topic: str) -> DataFrame:
        """Read the raw messages currently in `topic` on this broker."""
        return KafkaSource(
            self.bootstrap_servers, topic, extra_options=self.extra_options
        ).read(self.spark)

    def read(self, fields: Mapping[str, str] = SINK_FIELDS) -> DataFrame:
        def read_route(route: str, topic: str) -> DataFrame:
            return self.read_topic(topic).select(
                "kafka_value", lit(route).alias("route")
            )

        messages = read_route(VALID_ROUTE, self.valid_topic).union(
            read_route(DLQ_ROUTE, self.dlq_topic)
        )
        return with_json_fields(messages, decode_utf8("kafka_value"), fields).select(
            *fields, "route"
        )

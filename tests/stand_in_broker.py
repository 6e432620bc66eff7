"""A fake of Spark's Kafka connector that mirrors its columns and options without requiring a broker.

The "bootstrap server" is a local directory with one JSON Lines file per topic. Every topic has one partition.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Row
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


def append(broker_dir: Path, topic: str, key: str | None, value: str) -> None:
    with open(broker_dir / topic, "a") as log_file:
        log_file.write(json.dumps([key, value, datetime.now(UTC).isoformat()]) + "\n")


def messages(broker_dir: Path, topic: str) -> list[list]:
    """Return the key, value and arrival time of each message in a topic."""
    log_path = broker_dir / topic
    return (
        [json.loads(line) for line in log_path.read_text().splitlines()]
        if log_path.exists()
        else []
    )


class _FakeKafkaClient:
    def __init__(self, options: Mapping[str, str]) -> None:
        self.options = options
        self.broker = Path(options["kafka.bootstrap.servers"])

    def records(self) -> list[tuple]:
        topic = self.options["subscribe"]
        return [
            (
                None if key is None else key.encode(),
                value.encode(),
                topic,
                0,
                offset,
                datetime.fromisoformat(arrival),
            )
            for offset, (key, value, arrival) in enumerate(messages(self.broker, topic))
        ]

    def write(self, rows: Iterable[Row]) -> WriterCommitMessage:
        for row in rows:
            append(self.broker, **row.asDict())
        return WriterCommitMessage()


class _FakeKafkaReader(_FakeKafkaClient, DataSourceReader):
    def read(self, partition: object) -> Iterator[tuple]:
        return iter(self.records())


class _FakeKafkaStreamReader(_FakeKafkaClient, SimpleDataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {
            "offset": (
                0
                if self.options["startingOffsets"] == "earliest"
                else len(self.records())
            )
        }

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        batch = self.records()[start["offset"] :][
            : int(self.options["maxOffsetsPerTrigger"])
        ]
        return iter(batch), {"offset": start["offset"] + len(batch)}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter(self.records()[start["offset"] : end["offset"]])


class _FakeKafkaWriter(_FakeKafkaClient, DataSourceWriter):
    pass


class _FakeKafkaStreamWriter(_FakeKafkaClient, DataSourceStreamWriter):
    pass


class FakeKafkaDataSource(DataSource):
    def schema(self) -> str:
        return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

    def reader(self, schema: object) -> _FakeKafkaReader:
        return _FakeKafkaReader(self.options)

    def simpleStreamReader(self, schema: object) -> _FakeKafkaStreamReader:
        return _FakeKafkaStreamReader(self.options)

    def writer(self, schema: object, overwrite: bool) -> _FakeKafkaWriter:
        return _FakeKafkaWriter(self.options)

    def streamWriter(self, schema: object, overwrite: bool) -> _FakeKafkaStreamWriter:
        return _FakeKafkaStreamWriter(self.options)

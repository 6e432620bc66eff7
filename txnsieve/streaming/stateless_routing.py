"""Stateless per-message routing, which needs only Spark's built-in append sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from txnsieve.config import DEFAULT_POLICY, DLQ_ROUTE, VALID_ROUTE, Policy
from txnsieve.functions.checks import field_error, is_blank
from txnsieve.functions.json_text import decode_utf8
from txnsieve.operators.classification import screen
from txnsieve.operators.decoding import decode_payloads
from txnsieve.operators.routing import (
    topic_for_route,
    with_outgoing_message,
    with_route,
)
from txnsieve.schemas import POSITION_COLUMNS, to_ddl
from txnsieve.sinks.outputs import KafkaOutputs
from txnsieve.sinks.side_outputs import read_or_empty
from txnsieve.streaming.job import RunningJob, StreamJob, stream_input

# Store the source position and validation result alongside the value so audits do not need to parse it.
_OUTGOING_FIELDS = {
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "topic": "string",
    "key": "string",
    "error_reason": "string",
    "value": "string",
}
_RECORD_FIELDS = {
    "raw_json": "string",
    "user_id": "string",
    "amount": "double",
    "event_time": "timestamp",
    "source": "string",
    "error_reason": "string",
}


class IndependentOutputsJob(StreamJob):
    """Writes each output with a separate streaming query and checkpoint, so neither can block the other.

    The queries stay consistent without coordination because validation depends only on the message:
    there is no deduplication, and lateness is based on arrival time rather than processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: Policy = DEFAULT_POLICY,
        outputs: KafkaOutputs | None = None,
    ) -> None:
        super().__init__(spark, path, policy)
        self._topics = outputs

    def start_route(
        self, stream: DataFrame, route: str, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        routed_df = with_route(screen(stream.drop("batch_time"), self.policy)).filter(
            col("route") == route
        )
        outgoing_df = with_outgoing_message(routed_df)
        if self._topics:
            writer = self._topics.stream_writer(outgoing_df)
        else:
            writer = (
                outgoing_df.withColumn("topic", topic_for_route())
                .select(*_OUTGOING_FIELDS)
                .writeStream.format("parquet")
            )
            writer = writer.option("path", (self.folder / route).path)
        return self._launch(writer, route, trigger_seconds)

    def start(
        self, stream: DataFrame, trigger_seconds: float | None = None
    ) -> RunningJob:
        return RunningJob(
            [
                self.start_route(stream, route, trigger_seconds)
                for route in (VALID_ROUTE, DLQ_ROUTE)
            ]
        )

    def result(self) -> DataFrame:
        if self._topics:
            topic = topic_for_route(self._topics.valid_topic, self._topics.dlq_topic)
            messages_df = self._topics.read().withColumns(
                {"topic": topic, "key": col("user_id")}
            )
        else:
            messages_df = self.stored(VALID_ROUTE).union(self.stored(DLQ_ROUTE))
        return messages_df.select(
            *POSITION_COLUMNS, "topic", col("key").alias("message_key"), "error_reason"
        )

    def stored(self, route: str) -> DataFrame:
        """Read the keyed messages from a route's output directory."""
        return read_or_empty(
            self.spark, (self.folder / route).path, to_ddl(_OUTGOING_FIELDS)
        )


class FolderIngestJob(StreamJob):
    """Validates `stream_json_lines` input and writes it to `records/status=accepted` or `records/status=quarantined`.

    Each non-blank line is one record. File input has no arrival timestamps or offsets, so only field
    validation applies. The checkpoint tracks which files have been processed.
    """

    def start(
        self, stream: DataFrame, trigger_seconds: float | None = None
    ) -> RunningJob:
        lines_df = stream.filter(~is_blank("value")).select(
            decode_utf8("value").alias("raw_json")
        )
        validated_df = decode_payloads(lines_df).withColumn(
            "error_reason", field_error(self.policy)
        )
        status = (
            when(isnull("error_reason"), "accepted")
            .otherwise("quarantined")
            .alias("status")
        )
        writer = (
            validated_df.select(*_RECORD_FIELDS, status)
            .writeStream.format("parquet")
            .partitionBy("status")
        )
        return RunningJob(
            [
                self._launch(
                    writer.option("path", self._records_path), "ingest", trigger_seconds
                )
            ]
        )

    def result(self) -> DataFrame:
        return read_or_empty(
            self.spark, self._records_path, to_ddl(_RECORD_FIELDS)
        ).select(*_RECORD_FIELDS)

    @property
    def _records_path(self) -> str:
        return (self.folder / "records").path


def stream_independent_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed messages from both outputs, each written by a separate append-only query."""
    return stream_input(IndependentOutputsJob, spark, data_dir)

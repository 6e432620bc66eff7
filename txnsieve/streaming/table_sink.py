"""Stream valid payments into a typed table instead of a Kafka topic."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from txnsieve.functions.times import utc_date
from txnsieve.sinks.batches import AppendOnlyTable
from txnsieve.streaming.job import replay_input
from txnsieve.streaming.validator import RoutingJob
from txnsieve.workspace import cached

_PAYMENTS_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, "
    "user_id string, amount double, event_time timestamp, source string, event_date date"
)


class TableSinkJob(RoutingJob):
    """Appends each valid event once to `payments/event_date=<date>` and routes invalid events to the DLQ.

    Late-arriving events go to a new subdirectory of their date partition; existing files are never rewritten.
    """

    @cached_property
    def payments(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.folder / "payments", _PAYMENTS_SCHEMA, split_by="event_date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(self.classify(batch_df)) as classified_df:
            valid_df = classified_df.filter("is_valid").withColumn(
                "event_date", utc_date("event_time")
            )
            self.payments.append(valid_df, batch_id)
            self.send(classified_df.filter("NOT is_valid"), batch_id)

    def result(self) -> DataFrame:
        return self.payments.read()


def stream_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid payments into a table partitioned by event date and return its contents."""
    return replay_input(TableSinkJob, spark, data_dir)

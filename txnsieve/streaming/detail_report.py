"""The main job's persisted batch report: an ID and counts per batch, plus one detail line per message."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from txnsieve.operators.lookup import LookupTable
from txnsieve.plans.reporting.batches import (
    build_detail_lines,
    assign_batch_ids,
    report_line,
)
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sinks.batches import AppendOnlyTable, MicroBatchState
from txnsieve.workspace import Folder, materialize

_BATCH_SCHEMA = "batch_id bigint, batch_time timestamp, total_count bigint, valid_count bigint, invalid_count bigint"
_LINE_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, batch_time timestamp, report_line string"
)


class DetailReport:
    """Stores batches and detail lines in separate tables, so lines are written without a shuffle at any batch size.

    Batch IDs start at 0 and continue across restarts.
    """

    def __init__(self, folder: Folder) -> None:
        self.batches = AppendOnlyTable(folder / "batches", _BATCH_SCHEMA)
        self._lines = AppendOnlyTable(folder / "details", _LINE_SCHEMA)
        self._reported = MicroBatchState(
            folder / "state" / "reported_batches", "batch_count bigint"
        )

    def add(
        self, classified_df: DataFrame, counts_df: DataFrame, micro_batch_id: int
    ) -> None:
        """Idempotently add one micro-batch's classified events and per-batch counts to the report."""
        (previous_batch_count,) = self._reported.before(micro_batch_id).first() or (0,)
        self._lines.append(
            build_detail_lines(classified_df).withColumn("report_line", report_line()),
            micro_batch_id,
        )
        batches_df = materialize(counts_df)
        self.batches.append(
            assign_batch_ids(batches_df, first=previous_batch_count), micro_batch_id
        )
        batch_count = (count("*") + previous_batch_count).alias("batch_count")
        self._reported.save(batches_df.agg(batch_count), micro_batch_id)

    def is_complete(self, micro_batch_id: int) -> bool:
        """Return whether `add` has fully written the current micro-batch. The batch count is saved last."""
        return self._reported.is_saved(micro_batch_id)

    def read(self) -> DataFrame:
        """Return each message's detail line, joined with its batch ID and counts."""
        batch_lookup = LookupTable(
            self.batches.read(with_batch_id=True), ["micro_batch", "batch_time"]
        )
        lines_df = batch_lookup.join(self._lines.read(with_batch_id=True))
        return lines_df.select(
            *POSITION_COLUMNS, *self.batches.schema.names, "report_line"
        )

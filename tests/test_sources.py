"""Tests for archive-backed streams and Kafka connector options and records. No broker is required."""

import json
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame

from tests.building import BASE_TIME, make_df, payload, topic
from tests.comparing import to_sorted_tuples
from txnsieve import classify
from txnsieve.operators.classification import with_arrival_batch_time
from txnsieve.operators.routing import with_outgoing_message
from txnsieve.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS
from txnsieve.sinks.outputs import KafkaOutputs
from txnsieve.sources.files import stream_archived_messages
from txnsieve.sources.kafka import KafkaSource, as_messages
from txnsieve.sources.replay import Playback, Replay


def collect_micro_batches(stream_df: DataFrame, checkpoint_dir) -> list[list[tuple]]:
    """Run the stream and return each message's batch time and position, grouped by micro-batch."""
    batches = []
    positions_df = with_arrival_batch_time(stream_df).select(
        "batch_time", *POSITION_COLUMNS
    )
    writer = positions_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(to_sorted_tuples(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(checkpoint_dir)
    ).awaitTermination()
    return batches


def collect_replay_batches(playback: Playback, tmp_path) -> list[list[tuple]]:
    return [
        batch
        for stream_df in playback
        for batch in collect_micro_batches(stream_df, tmp_path / "checkpoint")
    ]


@pytest.mark.parametrize("rows_per_file", [1, 10_000])
def test_replay_delivers_messages_exactly_once_in_order_without_splitting_batches(
    odd_messages, tmp_path, monkeypatch, rows_per_file
):
    monkeypatch.setattr("txnsieve.sources.replay.MIN_ROWS_PER_FILE", rows_per_file)
    batches = collect_replay_batches(
        Replay(max_rows_per_trigger=60).stage(odd_messages, str(tmp_path / "replay")),
        tmp_path,
    )
    assert len(batches) > 10
    assert sum(batches, []) == to_sorted_tuples(
        with_arrival_batch_time(odd_messages), "batch_time", *POSITION_COLUMNS
    )
    assert all(earlier[-1][0] < later[0][0] for earlier, later in pairwise(batches))


def test_replay_respects_max_rows_per_trigger_when_batches_fit(spark, tmp_path):
    messages_df = topic(spark, [None] * 40, arrivals=range(0, 400, 10))
    batches = collect_replay_batches(
        Replay(max_rows_per_trigger=10).stage(messages_df, str(tmp_path / "replay")),
        tmp_path,
    )
    assert list(map(len, batches)) == [10] * 4


def test_interrupted_replay_resumes_and_includes_new_rows(spark, tmp_path):
    messages_df = topic(spark, [None] * 40, arrivals=range(0, 400, 10))
    replay = Replay(10)
    path = str(tmp_path / "replay")
    first_run = replay.stage(messages_df.filter("kafka_offset BETWEEN 1 AND 20"), path)
    batches = collect_micro_batches(next(iter(first_run)), tmp_path / "checkpoint")
    assert first_run.backlog() == 10

    second_run = replay.stage(messages_df, path)
    assert second_run.backlog() == 30
    batches += collect_replay_batches(second_run, tmp_path)
    offsets = [[offset for *_, offset in batch] for batch in batches]
    assert offsets == [
        [*range(1, 11)],
        [*range(11, 21)],
        [0, *range(21, 30)],
        [*range(30, 40)],
    ]
    assert (
        second_run.backlog() == 0
        and collect_replay_batches(replay.stage(messages_df, path), tmp_path) == []
    )


def test_file_stream_reads_each_file_once(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    batch_sizes = []
    for file_count in (2, 1):
        for _ in range(file_count):
            topic(spark, [None] * 3).coalesce(1).write.parquet(input_dir, mode="append")
        batch_sizes.append(
            list(
                map(
                    len,
                    collect_micro_batches(
                        stream_archived_messages(spark, input_dir, 1),
                        tmp_path / "checkpoint",
                    ),
                )
            )
        )
    assert batch_sizes == [[3, 3], [3]]


def test_file_stream_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_archived_messages(spark, str(tmp_path / "nothing"))


def test_kafka_source_defaults_to_earliest_offsets_and_tolerates_data_loss():
    assert KafkaSource("broker.invalid:9092").options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "transactions",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_kafka_source_accepts_custom_starting_offsets():
    offset_options = {"startingOffsets": json.dumps({"transactions": {"0": 2**33}})}
    assert (
        KafkaSource("broker.invalid:9092", extra_options=offset_options)
        .options()
        .items()
        >= offset_options.items()
    )


def test_kafka_records_are_mapped_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = as_messages(
        make_df(spark, schema, [(b"ann", b"{}", "transactions", 2, 7, BASE_TIME)])
    )
    expected_df = make_df(spark, MESSAGE_SCHEMA, [(7, 2, BASE_TIME, "ann", b"{}")])
    assert (messages_df.dtypes, to_sorted_tuples(messages_df)) == (
        expected_df.dtypes,
        to_sorted_tuples(expected_df),
    )


def test_kafka_sink_sets_topic_by_route(spark):
    outgoing_df = with_outgoing_message(
        classify(topic(spark, [payload(), payload(user_id=None)]))
    )
    records_df = KafkaOutputs(
        spark, "broker.invalid:9092", dlq_topic="rejects"
    ).records(outgoing_df)
    assert records_df.columns == ["topic", "key", "value"]
    assert to_sorted_tuples(records_df, "topic", "key") == [
        ("rejects", None),
        ("transactions_valid", "ann"),
    ]

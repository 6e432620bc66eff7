"""Test approximate aggregations and sampling against exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tests.building import time_at, make_df
from tests.comparing import run_sql, to_sorted_tuples
from txnsieve.plans.dead_letters.reports import dlq_review_sample, sample_dead_letters
from txnsieve.plans.history.summaries import (
    estimate_active_users,
    estimate_amount_quantiles,
    approx_active_users,
    approx_amount_quantiles,
    build_daily_user_sketches,
)
from txnsieve.plans.reporting.lateness import approx_arrival_delays
from txnsieve.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS
from txnsieve.sources.replay import Replay
from txnsieve.sources.tables import read_table
from txnsieve.sql import load_sql
from txnsieve.streaming.job import replayed
from txnsieve.streaming.users import HeavyKeysJob, stream_heavy_keys
from txnsieve.streaming.windows import WindowUsersJob, stream_window_users


@pytest.fixture(params=["odd_dir", "larger_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def select(
    columns: str, query_name: str, data_dir: str, where: str = "true"
) -> list[tuple]:
    return to_sorted_tuples(
        run_sql(
            f"SELECT {columns} FROM ({load_sql(query_name)}) WHERE {where}", data_dir
        )
    )


def group_values_by_key(rows: Iterable[tuple]) -> dict[tuple, list]:
    """Group the last column's values, using the preceding columns as the key."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def assert_quantiles(
    estimates: Sequence[float], values: Iterable[float], probabilities: Sequence[float]
) -> None:
    values = sorted(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.002 * len(values) + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance
    assert list(estimates) == sorted(estimates)


def test_amount_quantiles(spark, data_dir):
    exact = group_values_by_key(
        select("event_time::DATE, source_label, amount", "stored_payments", data_dir)
    )
    actual = to_sorted_tuples(approx_amount_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == list(exact)
    for day, source, count, min_amount, max_amount, *estimates in actual:
        amounts = exact[day, source]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        assert_quantiles(estimates, amounts, (0.5, 0.9, 0.99))


def test_amount_quantiles_for_group_much_larger_than_sketch(spark):
    columns = (
        "id AS kafka_offset",
        "0 AS kafka_partition",
        "double(id) AS amount",
        "'web' AS source",
    )
    history = spark.range(1, 200_001, numPartitions=9).selectExpr(
        *columns, "timestamp_seconds(0) AS event_time"
    )
    (row,) = to_sorted_tuples(estimate_amount_quantiles(history))
    assert_quantiles(row[-3:], range(1, 200_001), (0.5, 0.9, 0.99))


def test_arrival_delays(spark, data_dir):
    columns = (
        "date_trunc('hour', kafka_timestamp), coalesce(source, 'none'), delay_seconds"
    )
    exact = group_values_by_key(
        select(columns, "screened_events", data_dir, "field_error IS NULL")
    )
    actual = to_sorted_tuples(approx_arrival_delays(spark, data_dir))
    assert [row[:2] for row in actual] == list(exact)
    for hour, source, count, future_count, max_delay, *estimates in actual:
        delays = exact[hour, source]
        assert (count, future_count, max_delay) == (
            len(delays),
            sum(delay < 0 for delay in delays),
            max(delays),
        )
        assert_quantiles(estimates, delays, (0.5, 0.95, 0.99))


def test_active_users(spark, data_dir):
    query = "SELECT DISTINCT (event_time AT TIME ZONE 'UTC')::DATE, user_id FROM txn_history"
    user_days = to_sorted_tuples(run_sql(query, data_dir))
    actual = to_sorted_tuples(approx_active_users(spark, data_dir))
    assert [day for day, *_ in actual] == sorted({day for day, _ in user_days})
    for end_date, *estimates in actual:
        windows = [(end_date - timedelta(days), end_date) for days in (1, 7, 10_000)]
        exact = [
            len({user for day, user in user_days if start < day <= end})
            for start, end in windows
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_active_users_at_high_cardinality_with_bounded_sketch_size(spark):
    # Each of ten days has 50,000 users, of whom 10,000 are new.
    user_days = spark.range(500_000).selectExpr("id % 10 AS day", "id DIV 10 AS number")
    history = user_days.selectExpr(
        "timestamp_seconds(day * 86400) AS event_time",
        "string(number + day * 1e4) AS user_id",
    )
    sketches = build_daily_user_sketches(history)
    assert to_sorted_tuples(estimate_active_users(sketches))[-1][1:] == pytest.approx(
        (50_000, 110_000, 140_000), rel=0.05
    )
    (max_sketch_bytes,) = sketches.agg(F.max(octet_length("users"))).first()
    assert max_sketch_bytes == pytest.approx(16 * 1024, rel=0.01)


def assert_window_user_estimates(actual: list[tuple], data_dir: str) -> None:
    columns = "date_trunc('minute', event_time), user_id"
    exact = group_values_by_key(
        select(columns, "screened_events", data_dir, "own_error IS NULL")
    )
    assert [row[:1] for row in actual] == list(exact)
    for start, end, count, estimate in actual:
        assert (end - start, count) == (timedelta(minutes=1), len(exact[start,]))
        assert estimate == pytest.approx(len(set(exact[start,])), rel=0.1, abs=3)


def test_window_users(spark, larger_dir):
    assert_window_user_estimates(
        to_sorted_tuples(stream_window_users(spark, larger_dir)), larger_dir
    )


def test_window_users_are_unaffected_by_state_eviction(
    spark, odd_messages, odd_dir, tmp_path
):
    job = WindowUsersJob(spark, str(tmp_path))
    with replayed(odd_messages, Replay(min_triggers=8)) as replay_streams:
        for stream in replay_streams:
            running_job = job.start(stream)
            running_job.finish()
    assert_window_user_estimates(to_sorted_tuples(job.result()), odd_dir)
    assert running_job.queries[0].lastProgress.stateOperators[0].numRowsTotal < 20


def assert_heavy_hitters(actual: list[tuple], keys: Iterable[str | None]) -> None:
    exact = Counter(key for key in keys if key is not None)
    total_count = exact.total()
    assert {key for key, *_ in actual} >= {
        key for key, count in exact.items() if count >= 0.01 * total_count
    }
    for key, estimate, keyed_messages in actual:
        assert keyed_messages == total_count
        assert exact[key] >= 0.008 * total_count
        assert abs(estimate - exact[key]) <= 0.001 * total_count


def test_heavy_hitters(spark, data_dir):
    keys = run_sql("SELECT kafka_key FROM txn_messages", data_dir).column(0).to_pylist()
    assert_heavy_hitters(to_sorted_tuples(stream_heavy_keys(spark, data_dir)), keys)


def test_heavy_hitters_are_retained_among_many_rare_keys_with_bounded_state(
    spark, tmp_path
):
    keys = (
        ["early"] * 200
        + ["nearly"] * 159
        + [f"rare {n}" for n in range(19_441)]
        + [""] * 200
        + [None] * 500
    )
    messages = make_df(
        spark,
        MESSAGE_SCHEMA,
        [(offset, 0, time_at(offset), key, None) for offset, key in enumerate(keys)],
    )
    job = HeavyKeysJob(spark, str(tmp_path))
    with replayed(messages, Replay(min_triggers=6)) as replay_streams:
        job.replay(replay_streams)
    assert_heavy_hitters(to_sorted_tuples(job.result()), keys)
    assert job.summary.latest().count() <= job.counters + 1


def test_dlq_sample_has_up_to_twenty_weighted_records_per_reason(spark, data_dir):
    dlq_rows = select(
        "reason, kafka_partition, kafka_offset, raw_json", "dead_letters", data_dir
    )
    sample = dlq_review_sample(spark, data_dir)
    sampled_rows = to_sorted_tuples(sample, "reason", *POSITION_COLUMNS, "raw_json")
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        dlq_rows
    )
    assert to_sorted_tuples(
        sample, "reason", "draw_number", "reason_count", "sample_weight"
    ) == [
        (reason, draw_number, count, count / min(count, 20))
        for reason, count in Counter(reason for reason, *_ in dlq_rows).items()
        for draw_number in range(1, min(count, 20) + 1)
    ]


def test_dlq_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    dlq = read_table(spark, odd_dir, "dlq_messages")
    sampled_rows = to_sorted_tuples(sample_dead_letters(dlq))
    assert (
        to_sorted_tuples(sample_dead_letters(dlq.repartition(5, "kafka_timestamp")))
        == sampled_rows
    )
    assert to_sorted_tuples(sample_dead_letters(dlq, seed=1)) != sampled_rows

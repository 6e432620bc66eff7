"""Running sums, minima and maxima over window partitions too large for one task.

An ordered window sends all rows of a key to a single task. Here the rows are split into blocks
that are aggregated in parallel, and only one summary row per block is processed sequentially.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    shiftright,
    when,
    zeroifnull,
)

# Offsets are unique within a partition, so an offset block holds at most 2 ** 16 messages.
OFFSET_BLOCK_BITS = 16


class MergeableAggregate(NamedTuple):
    """An input column, its aggregate function, and a null-safe function to merge two partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Return a sum aggregate, which is 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a max aggregate, which is null for empty input."""
    return MergeableAggregate(value, F.max, greatest)


def min_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a min aggregate, which is null for empty input."""
    return MergeableAggregate(value, F.min, least)


def sketch_union(sketch: Column | str) -> MergeableAggregate:
    """Return an aggregate that unions HyperLogLog sketches."""

    def merge(left: Column, right: Column) -> Column:
        # An empty union has Spark's default precision and cannot be merged with a higher-precision sketch.
        left, right = (
            when(hll_sketch_estimate(side) > 0, side) for side in (left, right)
        )
        return coalesce(hll_union(left, right), left, right)

    return MergeableAggregate(sketch, hll_union_agg, merge)


def offset_block(
    offset: Column | str = "kafka_offset", bits: int = OFFSET_BLOCK_BITS
) -> Column:
    """Return the index of the block of 2 ** `bits` offsets that contains `offset`."""
    return shiftright(offset, bits)


def with_running_aggregates(
    df: DataFrame,
    *,
    order: Sequence[Column | str],
    block: Column,
    keys: Sequence[str] = (),
    through: Mapping[str, MergeableAggregate] | None = None,
    before: Mapping[str, MergeableAggregate] | None = None,
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add cumulative aggregate columns, computed per key.

    Args:
        df: input rows; read twice, so they should be stored, cached or materialized.
        order: sort order within each key.
        block: block ID; must be non-decreasing in `order`, with a bounded number of rows per block.
        keys: non-null partition columns; leave empty to aggregate across all rows.
        through: aggregates over all rows up to and including the current row and its ties.
        before: aggregates over all preceding rows; these require an `order` without ties.
        overall: aggregates over all rows of the key.
    """
    through, before, overall = through or {}, before or {}, overall or {}
    aggregates = {**through, **before, **overall}
    blocked_df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]

    block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_aggs_df = blocked_df.groupBy(*block_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    carry_df = block_aggs_df.select(
        *block_keys,
        *[
            agg.aggregate(name)
            .over(all_blocks if name in overall else preceding_blocks)
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ],
    )

    running_window = Window.partitionBy(*block_keys).orderBy(*order)
    preceding_rows = running_window.rowsBetween(Window.unboundedPreceding, -1)
    local_aggs_df = blocked_df.withColumns(
        {
            f"_local_{name}": agg.aggregate(agg.value).over(
                running_window if name in through else preceding_rows
            )
            for name, agg in {**through, **before}.items()
        }
    )

    def finalize_aggregate(name: str) -> Column:
        carry = col(f"_carried_{name}")
        return (
            carry
            if name in overall
            else aggregates[name].merge(carry, col(f"_local_{name}"))
        ).alias(name)

    return local_aggs_df.join(carry_df, block_keys, "left").select(
        *df.columns, *map(finalize_aggregate, aggregates)
    )

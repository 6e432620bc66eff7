"""Ranks, medians and percentiles in groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    spark_partition_id,
    when,
)

from txnsieve.functions.times import floor_div
from txnsieve.operators.running import with_running_aggregates, total
from txnsieve.workspace import materialize

# The relative rank error of an approximate percentile is at most 1 / APPROX_PERCENTILE_ACCURACY.
APPROX_PERCENTILE_ACCURACY = 2_000


def with_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by `order` into roughly equal partitions and add the partition ID as `block`.

    Use with `with_running_aggregates` when the values have no natural blocks. Range boundaries are
    sampled, so the result is materialized to keep them consistent across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return each group's distinct values with their count (`copies`), maximum rank (`last_place`) and `group_size`.

    Ranks are 1-based and ascending. Group the result by `keys` and select values with the aggregates
    below. Equal values are combined before the shuffle, and no task has to process an entire group.
    """
    histogram = df.groupBy(*keys, value.alias("value")).agg(count("*").alias("copies"))
    return with_running_aggregates(
        with_range_blocks(histogram, [*keys, "value"]),
        keys=keys,
        order=["value"],
        block=col("block"),
        through={"last_place": total("copies")},
        overall={"group_size": total("copies")},
    )


def value_at_rank(rank: Column) -> Column:
    """Return the value at `rank`, as an aggregate over `rank_distinct_values`."""
    return F.min(when(col("last_place") >= rank, col("value")))


def exact_percentile(percent: int) -> Column:
    """Return the nearest-rank percentile, as an aggregate over `rank_distinct_values`."""
    return value_at_rank(floor_div(col("group_size") * percent + 99, 100))


def exact_median() -> Column:
    """Return the middle value, or the mean of the middle two, as an aggregate over `rank_distinct_values`."""
    size = col("group_size")
    return (
        value_at_rank(floor_div(size + 1, 2)) + value_at_rank(floor_div(size, 2) + 1)
    ) / 2


def approx_percentiles(value_col: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one approximate aggregate per named quantile over unranked rows, sharing one bounded-size sketch."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), APPROX_PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]

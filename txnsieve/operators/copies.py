"""Deduplication and duplicate flagging that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, pmod, struct, when

from txnsieve.operators.lookup import LookupTable
from txnsieve.workspace import materialize

NUM_SALT_BUCKETS = 65_536

# Skew detection samples one row in _SAMPLE_STRIDE. Keys sampled fewer than _MIN_SAMPLE_COUNT times are too small to salt.
_SAMPLE_STRIDE = 256
_MIN_SAMPLE_COUNT = 4


def deduplicate_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key with the `order` and `carry` columns of its first row, plus any `aggregates`.

    Uses a plain aggregation, so duplicates are combined map-side before the shuffle.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = df.groupBy(*keys).agg(
        F.min(struct(*order, *carry)).alias("_first"), *agg_exprs
    )
    return groups.select(*keys, "_first.*", *aggregates)


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[str],
    lanes: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Add `is_repeat`, which is false only for the first row of each key. `order` must be unique within a key.

    The rows are shuffled once. A client stuck in a retry loop can heavily skew a key, so skewed keys
    are detected first. Their first rows are found by aggregating the key and order columns, which lets
    their rows be salted across `lanes` buckets. Sampling affects only the plan, never the result.
    `df` is scanned again for the sample, with a filter on the last `order` column pushed down to the scan.
    """
    key = struct(*keys).alias("_key")
    sort_key = struct(*order)
    skewed_keys = _find_skewed_keys(
        df.filter(pmod(F.hash(order[-1]), _SAMPLE_STRIDE) == 0).select(key)
    )
    if skewed_keys is None:
        return df.withColumn(
            "is_repeat",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) > 1,
        )

    keyed = df.select("*", key)
    skewed_rows = LookupTable(skewed_keys, ["_key"]).join(
        keyed, "left_semi", spread_by=order
    )
    first_rows = LookupTable(
        materialize(skewed_rows.groupBy("_key").agg(F.min(sort_key).alias("_first"))),
        ["_key"],
    )
    salt = when(isnotnull("_first"), pmod(F.hash(*order), lanes))
    row_number = F.row_number().over(Window.partitionBy(*keys, salt).orderBy(*order))
    is_duplicate = coalesce(sort_key != col("_first"), row_number > 1)
    return first_rows.join(keyed, "left", spread_by=order).select(
        *df.columns, is_duplicate.alias("is_repeat")
    )


def _find_skewed_keys(sample: DataFrame) -> DataFrame | None:
    """Return the keys with at least half an average shuffle partition's share of rows, or None if there are none.

    The threshold limits the result to twice as many keys as there are shuffle partitions.
    """
    key_counts = sample.groupBy("_key").count()
    max_count, total_count = key_counts.agg(F.max("count"), F.sum("count")).first()
    num_partitions = int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = max(_MIN_SAMPLE_COUNT, (total_count or 0) / (2 * num_partitions))
    return (
        materialize(key_counts.filter(col("count") >= threshold).select("_key"))
        if (max_count or 0) >= threshold
        else None
    )

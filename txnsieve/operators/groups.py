"""Group transformations for skewed data, where most groups are small but any one may be very large."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from txnsieve.operators.lookup import LookupTable
from txnsieve.workspace import materialize

MAX_SMALL_GROUP_ROWS = 200_000

Transform = Callable[[DataFrame], DataFrame]


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    gathered: Transform,
    spread: Transform,
    max_gathered: int = MAX_SMALL_GROUP_ROWS,
) -> DataFrame:
    """Apply `gathered` to groups with at most `max_gathered` rows and `spread` to larger groups.

    Both transforms must compute the same result. `gathered` may process a whole group in one task, which
    is cheaper; `spread` must not. `df` is read more than once, so it should be stored or materialized.
    """
    # Count rows by key hash. A collision only routes a small group through the slower transform.
    group_hash = xxhash64(*keys).alias("_group")
    large_group_hashes = (
        df.groupBy(group_hash)
        .count()
        .filter(col("count") > max_gathered)
        .select("_group")
    )
    large_groups = LookupTable(materialize(large_group_hashes), ["_group"])
    if not large_groups.size.rows:
        return gathered(df)
    hashed = df.select("*", group_hash)
    small_df, large_df = (
        large_groups.join(hashed, how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return gathered(small_df).unionByName(spread(large_df))

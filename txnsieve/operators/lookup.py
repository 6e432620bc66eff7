"""Lookup joins that handle skewed join keys by broadcasting or salting."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from txnsieve.schemas import POSITION_COLUMNS

BROADCAST_BYTES = 64 * 1024 * 1024

# Keys with more rows than this are split into salt buckets so that multiple tasks can join them.
ROWS_PER_LANE = 250_000
MAX_SPLIT_KEYS = 100_000

# Configuration tables up to this size are inlined in the query plan as literals.
MAX_CONSTANT_ROWS = 200
MAX_LITERAL_BYTES = 256 * 1024

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_ROW_OVERHEAD_BYTES = 48


class TableSize(NamedTuple):
    """Row count and estimated size in bytes, as returned by `estimate_table_size`."""

    rows: int
    bytes: int


def estimate_table_size(df: DataFrame) -> TableSize:
    """Count a table's rows and estimate their size in bytes in a hash table."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return TableSize(row_count, total_bytes or 0)


def can_inline_in_plan(df: DataFrame) -> bool:
    """Return whether a configuration table is small enough to send with every task as a literal in the plan."""
    size = estimate_table_size(df)
    return size.rows <= MAX_CONSTANT_ROWS and size.bytes <= MAX_LITERAL_BYTES


class LookupTable:
    """A lookup table whose size is estimated once, for joining to any number of tables or micro-batches.

    If it fits within both `BROADCAST_BYTES` and `max_broadcast_bytes`, it is broadcast to avoid a
    shuffle. Larger tables use a shuffle join with skewed keys salted across multiple tasks.
    `lookup_df` is read more than once, so it should be stored, cached or materialized.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        max_broadcast_bytes: float = math.inf,
    ) -> None:
        self.facts = lookup_df
        self.keys = list(keys)
        self.size = estimate_table_size(lookup_df)
        self.is_broadcast = self.size.bytes <= min(BROADCAST_BYTES, max_broadcast_bytes)

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = POSITION_COLUMNS,
    ) -> DataFrame:
        """Join `df` (the left side) to the lookup table.

        The `spread_by` columns are hashed for the salt, so they should distinguish rows within a key.
        Unless the lookup table is broadcast, the join keys of `df` are scanned again to detect skew.
        """
        if self.is_broadcast:
            return df.join(broadcast(self.facts), self.keys, how)

        # Salt only the most frequent keys to bound this broadcast, which holds two numbers per key. Keys
        # beyond the limit have under 1 / MAX_SPLIT_KEYS of the rows. All unsalted keys join in bucket 0.
        key_hash = xxhash64(*self.keys).alias("_key_hash")
        bucket_counts = df.groupBy(key_hash).agg(
            ceil(count("*") / ROWS_PER_LANE).alias("_lanes")
        )
        skewed_keys = (
            bucket_counts.filter("_lanes > 1")
            .orderBy(desc("_lanes"), "_key_hash")
            .limit(MAX_SPLIT_KEYS)
        )

        def with_bucket_count(side: DataFrame) -> DataFrame:
            return side.select("*", key_hash).join(
                broadcast(skewed_keys), "_key_hash", "left"
            )

        num_buckets = coalesce("_lanes", lit(1))
        salted = with_bucket_count(df).select(
            *df.columns, pmod(xxhash64(*spread_by), num_buckets).alias("_lane")
        )
        all_salts = explode(sequence(lit(0), num_buckets - 1)).alias("_lane")
        replicated_lookup = with_bucket_count(self.facts).select(
            *self.facts.columns, all_salts
        )
        return salted.join(replicated_lookup, [*self.keys, "_lane"], how).drop("_lane")

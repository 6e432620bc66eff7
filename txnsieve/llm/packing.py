"""Best-fit decreasing bin packing of documents into training sequences of several allowed lengths.

Pieces are placed longest first, each into the open bin it fits most tightly. If none has enough space,
a new bin is opened with the capacity that has the lowest cost per token it can still expect to hold.
Finally, every bin shrinks to the cheapest capacity that fits its contents. The corpus is hash-partitioned
into bounded-size shards that share its length distribution and are packed independently.

Edge cases:
    - A document is split only if it exceeds the maximum sequence length, into full sequences and a remainder.
    - A document with a zero, null or negative token count yields one row with 0 tokens and no bin.
    - Duplicate rows are all packed. Pieces of equal length are placed in `doc_id` order, nulls last.
    - Empty input gives empty output. Columns other than the two required ones are ignored.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from txnsieve.llm.tables import materialize
from txnsieve.llm.tokenizer import BroadcastTokenizer
from txnsieve.llm.workers import prepare_workers

PIECES_PER_SHARD = 20_000
_COPIES_PER_CHUNK = 256

_PLACEMENT_SCHEMA = (
    "doc_id long, piece long, first_token long, n_tokens long, bin_id long, bin_offset long, "
    "capacity long, bin_tokens long"
)


def training_cost(
    length: int, overhead: float = 256, attention_crossover: float = 24_576
) -> float:
    """Estimate a sequence's cost in tokens: overhead + length + attention, which equals length at `attention_crossover`."""
    return overhead + length + length**2 / attention_crossover


SEQUENCE_COSTS = {
    length: training_cost(length) for length in (512, 1024, 2048, 4096, 8192)
}


class PackingResult(NamedTuple):
    """The bin index and offset of each piece, and the capacity and load of each bin."""

    bins: list[int]
    offsets: list[int]
    capacities: list[int]
    loads: list[int]


def pack_best_fit(sizes: list[int], costs: Mapping[int, float]) -> PackingResult:
    """Assign pieces to bins using best fit. `sizes` must be positive and sorted in descending order."""
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        if (best_fit_index := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(length, remaining_tokens), length)
                for length, cost in costs.items()
                if length >= size
            )
            bin_index = len(loads)
            loads.append(0)
        bins.append(bin_index)
        offsets.append(loads[bin_index])
        loads[bin_index] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in loads
    ]
    return PackingResult(bins, offsets, capacities, loads)


def pack_lengths(
    lengths_df: DataFrame, costs: Mapping[int, float] = SEQUENCE_COSTS
) -> DataFrame:
    """Pack documents (`doc_id`, `n_tokens`) into bins; `costs` maps each allowed sequence length to its cost.

    Returns one row per piece: `doc_id`, `piece`, `first_token` and `n_tokens` (its span in the document),
    `bin_id` and `bin_offset` (its position in a sequence), and that sequence's `capacity` and `bin_tokens`.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    prepare_workers(lengths_df.sparkSession)
    max_length = lit(max(costs)).cast("long")
    doc_lengths = lengths_df.select(
        col("doc_id").cast("long"),
        greatest("n_tokens", lit(0)).cast("long").alias("length"),
    )
    piece_starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), max_length)
    exploded = doc_lengths.select(
        "*", posexplode(piece_starts).alias("piece", "first_token")
    )
    piece_size = least(max_length, col("length") - col("first_token"))
    pieces = exploded.select(
        "doc_id", col("piece").cast("long"), "first_token", piece_size.alias("n_tokens")
    )
    piece_counts = materialize(pieces.groupBy(*pieces.columns).count())
    num_shards = max(
        1,
        math.ceil(
            (piece_counts.agg(F.sum("count")).first()[0] or 0) / PIECES_PER_SHARD
        ),
    )

    # Salt duplicate rows in small chunks so that a heavily duplicated row cannot skew one shard.
    salted = piece_counts.withColumn(
        "lot", explode(sequence(lit(0), col("count") - 1, lit(_COPIES_PER_CHUNK)))
    )
    sharded = salted.select(
        *pieces.columns,
        least(lit(_COPIES_PER_CHUNK), col("count") - col("lot")).alias("copies"),
        pmod(xxhash64(*pieces.columns, "lot"), lit(num_shards)).alias("shard"),
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, costs), _PLACEMENT_SCHEMA
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
) -> DataFrame:
    """Run `pack_lengths` on each text's token count plus one EOS token, so a null or empty text takes one token."""
    return pack_lengths(
        docs.select("doc_id", (tokenizer.length("text") + 1).alias("n_tokens")), costs
    )


def _pack_shard(shard: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    pieces = shard.take(np.repeat(np.arange(len(shard)), shard["copies"].to_numpy()))
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    sizes = pieces["n_tokens"].to_numpy()
    packed = pack_best_fit(sizes[sizes > 0].tolist(), costs)
    bins, offsets, capacities, loads = (np.array(column, np.int64) for column in packed)
    placement = {
        "bin_id": (shard["shard"][0].as_py() << 32) + bins,
        "bin_offset": offsets,
        "capacity": capacities[bins],
        "bin_tokens": loads[bins],
    }
    null_padding = pa.nulls(len(pieces) - len(bins), pa.int64())
    for name, values in placement.items():
        pieces = pieces.append_column(
            name, pa.concat_arrays([pa.array(values), null_padding])
        )
    return pieces.drop_columns(["copies", "shard"])

"""Count tokens without materializing token ids, by encoding each distinct pre-token once and aggregating.

A document's count is the sum of frequency * pieces over its pre-tokens. The most frequent pre-tokens,
which would be the hot keys of that join, are broadcast and joined map-side. Only the frequencies of
rare pre-tokens are shuffled to join with their piece counts.

Edge cases:
    - A null, empty or blank text is counted like any other, as 0 bytes or tokens where it has none.
    - Each row gets its own count, even if duplicated or missing a `doc_id`; an empty table gives an empty result.
    - Columns other than `doc_id` and `text` are ignored.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from txnsieve.llm.kernels.ragged import RaggedArray, text_chunk_slices
from txnsieve.llm.tables import materialize
from txnsieve.llm.tokenizer import BroadcastTokenizer
from txnsieve.llm.workers import BATCH_BYTES, Batches, map_batches, make_text_udf
from txnsieve.operators.lookup import LookupTable
from txnsieve.workspace import scratch

# Limits on the number and byte length of the pre-tokens that are broadcast.
FREQUENT_PRE_TOKENS = 400_000
_FREQUENT_PRE_TOKEN_BYTES = 32


def pre_token_vocabulary(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return each distinct `pre_token` as UTF-8, with its `frequency` and encoded token count (`pieces`)."""
    partial_counts = map_batches(
        docs.select("text"),
        partial(_count_pre_tokens, tokenizer),
        "pre_token binary, frequency long",
    )
    count_pieces = make_text_udf(
        lambda pre_tokens: pa.array(tokenizer.encoder().pieces(pre_tokens).lengths),
        "long",
    )
    frequencies = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return frequencies.withColumn("pieces", count_pieces("pre_token"))


def count_tokens(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (the tokenizer's exact count) for each row of `docs`."""
    spark = docs.sparkSession
    with scratch(spark, "token-counts") as work_dir:
        vocabulary = materialize(pre_token_vocabulary(docs, tokenizer), work_dir)
        frequent = spark.sparkContext.broadcast(_select_frequent_pre_tokens(vocabulary))
        partial_counts = map_batches(
            docs.select(col("doc_id").cast("long"), "text"),
            partial(_partial_token_counts, tokenizer, frequent),
            "doc_id long, n_bytes long, frequent_tokens long, rare array<struct<pre_token: binary, uses: long>>",
        )
        partial_counts = materialize(
            partial_counts.withColumn("row", monotonically_increasing_id()), work_dir
        )

        piece_counts = LookupTable(
            vocabulary.select("pre_token", "pieces"), ["pre_token"]
        )
        rare_pre_tokens = piece_counts.join(
            partial_counts.select("row", inline("rare")), spread_by=["row"]
        )
        rare_counts = rare_pre_tokens.groupBy("row").agg(
            F.sum(col("uses") * col("pieces")).alias("rare_tokens")
        )
        n_tokens = col("frequent_tokens") + zeroifnull("rare_tokens")
        return materialize(
            partial_counts.join(rare_counts, "row", "left").select(
                "doc_id", "n_bytes", n_tokens.alias("n_tokens")
            )
        )


def _count_pre_tokens(
    tokenizer: BroadcastTokenizer, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], BATCH_BYTES):
            distinct, pre_token_ids = tokenizer.encoder().pre_tokens(
                batch["text"][chunk]
            )
            yield pa.record_batch(
                [distinct.cast(pa.binary()), np.bincount(pre_token_ids.values)],
                ["pre_token", "frequency"],
            )


def _select_frequent_pre_tokens(vocabulary: DataFrame) -> pa.Table:
    """Select the most frequent short pre-tokens, taking as many whole log2 frequency buckets as fit in the broadcast."""
    eligible = vocabulary.filter(octet_length("pre_token") <= _FREQUENT_PRE_TOKEN_BYTES)
    eligible = eligible.withColumn("power", floor(log2("frequency")))
    selected_powers = []
    capacity = FREQUENT_PRE_TOKENS
    for power, count in sorted(
        eligible.groupBy("power").count().collect(), reverse=True
    ):
        if (capacity := capacity - count) >= 0:
            selected_powers.append(power)
    return (
        eligible.filter(col("power").isin(selected_powers))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _partial_token_counts(
    tokenizer: BroadcastTokenizer, frequent: Broadcast[pa.Table], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count from frequent pre-tokens, and the occurrence count of each rare one."""
    frequent_pre_tokens = frequent.value["pre_token"].cast(pa.large_binary())
    piece_counts = np.append(frequent.value["pieces"].to_numpy(), 0)
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], BATCH_BYTES):
            texts = batch["text"][chunk]
            distinct, pre_token_ids = tokenizer.encoder().pre_tokens(texts)
            unique_ids, counts = pre_token_ids.tally()
            lookup_indices = (
                pc.index_in(distinct, frequent_pre_tokens)
                .fill_null(-1)
                .to_numpy()[unique_ids.values]
            )
            rare_ids = unique_ids.keep(lookup_indices < 0).to_lists()
            rare_entries = pa.StructArray.from_arrays(
                [
                    distinct.take(rare_ids.values).cast(pa.binary()),
                    counts[lookup_indices < 0],
                ],
                ["pre_token", "uses"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_bytes": RaggedArray.of_bytes(texts).lengths,
                    "frequent_tokens": RaggedArray(
                        counts * piece_counts[lookup_indices], unique_ids.offsets
                    ).sums(),
                    "rare": pa.ListArray.from_arrays(rare_ids.offsets, rare_entries),
                }
            )

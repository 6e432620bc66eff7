"""Detect benchmark contamination in training documents using Wu-Manber n-gram search.

An n-gram is `ngram_size` consecutive words of a benchmark item. A document word is a hit if it is
covered by any matching n-gram. Matching is case-insensitive (A-Z only) and ignores ASCII punctuation
and whitespace between words.

Edge cases:
    - An item shorter than `ngram_size` words yields a single n-gram; an item with no words yields none.
    - Null or empty text has no words and never matches. An empty benchmark matches nothing.
    - Items that share an `item_id` are reported once. Items with a null ID produce hits but are not listed.
    - Every document row, including duplicates, gets its own result, and empty input gives empty output.
      Other columns are preserved, except that an existing `overlap` column is overwritten.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    flatten,
    inline,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from txnsieve.llm.kernels.ragged import RaggedArray, concat_ranges
from txnsieve.llm.kernels.words import TokenizedTexts
from txnsieve.llm.kernels.wu_manber import PatternTables
from txnsieve.llm.similarity.measure import TEXT_KEY, text_key
from txnsieve.llm.tables import materialize
from txnsieve.llm.workers import make_text_udf
from txnsieve.operators.lookup import LookupTable, estimate_table_size
from txnsieve.workspace import scratch

NGRAM_SIZE = 10

# Bytes of benchmark text per broadcast index. The index uses about 12x this much memory.
BYTES_PER_INDEX = 8 * 1024 * 1024

_CHUNK_BYTES = 1024 * 1024
_OVERLAP_SCHEMA = (
    "struct<n_words: long, hit_words: array<long>, item_ids: array<string>>"
)


@dataclass(frozen=True)
class NgramIndex:
    """Index of distinct benchmark n-grams, with search tables and item posting lists for each n-gram length."""

    item_ids: pa.Array
    tables: list[tuple[PatternTables, RaggedArray]]

    @classmethod
    def build(cls, items: pa.Table, ngram_size: int) -> NgramIndex:
        item_ids = items["item_id"].drop_null().unique().sort()
        item_indices = pc.index_in(items["item_id"], item_ids).fill_null(-1).to_numpy()
        words = TokenizedTexts.of(items["text"].combine_chunks())
        hashes = words.hashes()
        word_ids = (
            words.spellings(np.arange(len(hashes)))
            .dictionary_encode()
            .indices.to_numpy()
        )
        word_counts = np.diff(words.offsets)
        lengths = np.minimum(word_counts, ngram_size)

        tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_rows = np.flatnonzero(lengths == length)
            ngram_counts = word_counts[item_rows] - length + 1
            starts = concat_ranges(words.offsets[item_rows], ngram_counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            _, unique_idx, pattern_ids = np.unique(
                ngrams.view(f"V{ngrams.strides[0]}").ravel(), True, True
            )
            postings = RaggedArray.of_rows(
                np.repeat(item_indices[item_rows], ngram_counts),
                pattern_ids,
                len(unique_idx),
            )
            tables.append(
                (
                    PatternTables.build(words, hashes, starts[unique_idx], length),
                    postings.keep(postings.values >= 0),
                )
            )
        return cls(item_ids, tables)

    def overlap(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        is_hit = np.zeros(len(hashes), bool)
        hit_texts = [np.empty(0, np.int64)]
        hit_items = [np.empty(0, np.int32)]
        for patterns, postings in self.tables:
            starts, pattern_ids = patterns.search(words, hashes)
            is_hit[starts[:, None] + np.arange(patterns.length)] = True
            text_idx, pattern_ids = np.divmod(
                np.unique(words.text_of(starts) * len(postings) + pattern_ids),
                len(postings),
            )
            items = postings.take(pattern_ids)
            hit_texts.append(np.repeat(text_idx, items.lengths))
            hit_items.append(items.values)

        word_counts = np.diff(words.offsets)
        hits = (
            RaggedArray(concat_ranges(0, word_counts), words.offsets)
            .keep(is_hit)
            .to_lists()
        )
        item_indices = (
            RaggedArray.of_rows(
                np.concatenate(hit_items), np.concatenate(hit_texts), len(texts)
            )
            .distinct()
            .to_lists()
        )
        item_ids = pa.ListArray.from_arrays(
            item_indices.offsets, self.item_ids.take(item_indices.values)
        )
        return pa.StructArray.from_arrays(
            [word_counts, hits, item_ids], ["n_words", "hit_words", "item_ids"]
        )


def with_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Add an `overlap` struct with `n_words`, `hit_words` (zero-based positions) and `item_ids` (sorted strings).

    The size of the benchmark (`item_id`, `text`) is estimated first. If it fits in one index, the search takes
    a single pass with no shuffle. Otherwise it is sharded and searched in one pass per shard, with the same result.
    """
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    num_shards = math.ceil(estimate_table_size(items).bytes / BYTES_PER_INDEX)
    if num_shards <= 1:
        return docs.withColumn(
            "overlap", _compute_overlap(_broadcast_index(items, ngram_size))
        )

    with scratch(docs.sparkSession, "decontamination") as scratch_dir:
        shard_results = []
        for shard in range(num_shards):
            index = _broadcast_index(
                items.filter(pmod(xxhash64("item_id", "text"), num_shards) == shard),
                ngram_size,
            )
            shard_df = docs.select(
                *text_key("text"), inline(array(_compute_overlap(index)))
            )
            shard_results.append(
                materialize(
                    shard_df.filter("size(hit_words) > 0") if shard else shard_df,
                    scratch_dir,
                )
            )
            index.destroy()
        merged = struct(
            F.max("n_words").alias("n_words"),
            _union_arrays("hit_words"),
            _union_arrays("item_ids"),
        )
        overlaps = materialize(
            reduce(DataFrame.union, shard_results)
            .groupBy(*TEXT_KEY)
            .agg(merged.alias("overlap"))
        )
    rows = docs.select(*text_key("text"), "doc_id", struct("*").alias("row"))
    joined = LookupTable(overlaps, TEXT_KEY).join(rows, spread_by=["doc_id"])
    return joined.select(
        col("row").withField("overlap", col("overlap")).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving all input columns."""
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        with_benchmark_overlap(rows, benchmark, ngram_size)
        .filter("size(overlap.hit_words) = 0")
        .select("row.*")
    )


def _broadcast_index(items: DataFrame, ngram_size: int) -> Broadcast[NgramIndex]:
    return items.sparkSession.sparkContext.broadcast(
        NgramIndex.build(items.toArrow(), ngram_size)
    )


def _compute_overlap(index: Broadcast[NgramIndex]) -> Column:
    return make_text_udf(
        lambda texts: index.value.overlap(texts), _OVERLAP_SCHEMA, _CHUNK_BYTES
    )("text")


def _union_arrays(name: str) -> Column:
    """Aggregate an array column into its sorted, deduplicated union.

    `collect_set` holds at most one array per shard for each text, however many duplicates the text has.
    """
    return sort_array(array_distinct(flatten(collect_set(name)))).alias(name)

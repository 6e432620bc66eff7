"""LSH banding: find candidate texts whose signatures match in at least one band.

Every text has dozens of band keys and nearly all are unique. They are therefore shuffled as packed
binary blocks rather than rows, and only keys shared by at least two texts are expanded into rows.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnsieve.llm.kernels.hashing import mix64, odd_multipliers
from txnsieve.llm.kernels.ragged import (
    RaggedArray,
    lengths_to_offsets,
    run_offsets,
    text_chunk_slices,
)
from txnsieve.llm.similarity.measure import SimilarityMeasure
from txnsieve.llm.tables import get_shuffle_partitions
from txnsieve.llm.workers import CHUNK_BYTES, Batches, map_batches

ENTRIES_PER_SHARD = 250_000
ENTRIES_PER_FLUSH = 1_000_000

_ENTRY_DTYPE = np.dtype([("bucket", "<i8"), ("node", "<i8")])


def shared_buckets(
    texts: DataFrame, num_distinct_texts: int, measure: SimilarityMeasure
) -> DataFrame:
    """Return (`bucket`, `node`, `partner`) for LSH buckets with at least two distinct (`node`, `text`) rows.

    Most such buckets have exactly two members. Each pair yields one row however many buckets it shares, with the
    larger node as `partner` and a null `bucket`. Larger buckets yield one row per member, with a null `partner`.
    """
    num_shards = max(
        1, math.ceil(num_distinct_texts * measure.bands / ENTRIES_PER_SHARD)
    )
    packed = map_batches(
        texts.select("node", "text"),
        partial(_compute_lsh_bands, measure, num_shards),
        "shard int, entries binary",
    )
    partitioned = packed.repartitionById(get_shuffle_partitions(texts), "shard")
    return (
        partitioned.groupBy("shard")
        .applyInArrow(_filter_shared_buckets, "bucket long, node long, partner long")
        .distinct()
    )


def _compute_lsh_bands(
    measure: SimilarityMeasure, num_shards: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    multipliers = odd_multipliers(measure.bands * measure.band_size)
    nodes, keys, num_buffered = [], [], 0
    for batch in batches:
        batch = batch.take(np.unique(batch["node"].to_numpy(), return_index=True)[1])
        for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES):
            shingles = measure.shingles(batch["text"][chunk])
            non_empty = np.flatnonzero(shingles.lengths)
            signatures = measure.signatures(
                RaggedArray.of_lengths(shingles.values, shingles.lengths[non_empty])
            )
            keys.append(
                mix64(
                    (signatures * multipliers)
                    .reshape(-1, measure.bands, measure.band_size)
                    .sum(axis=2)
                )
            )
            nodes.append(batch["node"][chunk].to_numpy()[non_empty])
            num_buffered += keys[-1].size
        if num_buffered >= ENTRIES_PER_FLUSH:
            yield from _pack_entries_by_shard(
                np.concatenate(nodes), np.concatenate(keys), num_shards
            )
            nodes, keys, num_buffered = [], [], 0
    if num_buffered:
        yield from _pack_entries_by_shard(
            np.concatenate(nodes), np.concatenate(keys), num_shards
        )


def _pack_entries_by_shard(
    nodes: np.ndarray, keys: np.ndarray, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack (`bucket`, `node`) entries into one binary block per shard.

    Three members are enough for a shard to detect that a bucket is larger than a pair. Additional members skip
    that check and are partitioned by node into negative-numbered shards, so a hot bucket does not skew its shard.
    """
    nodes, first_indices = np.unique(nodes, return_index=True)
    buckets = keys[first_indices].reshape(-1)
    order = np.argsort(buckets)
    entries = np.empty(len(order), _ENTRY_DTYPE)
    entries["bucket"], entries["node"] = (
        buckets[order].view(np.int64),
        nodes[order // keys.shape[1]],
    )

    is_overflow = np.zeros(len(entries), bool)
    is_overflow[3:] = entries["bucket"][3:] == entries["bucket"][:-3]
    primary = entries[~is_overflow]
    overflow = entries[is_overflow]
    overflow = overflow[np.argsort(overflow["node"].view(np.uint64))]

    def hash_to_shard(hashes: np.ndarray) -> np.ndarray:
        return ((hashes.view(np.uint64) >> 32) * num_shards >> 32).view(np.int64)

    for subset, shard_ids in (
        (primary, hash_to_shard(primary["bucket"])),
        (overflow, -1 - hash_to_shard(overflow["node"])),
    ):
        offsets = run_offsets(shard_ids)
        blocks = RaggedArray(subset, offsets).to_binary().cast(pa.binary())
        yield pa.record_batch(
            [shard_ids[offsets[:-1]].astype(np.int32), blocks], ["shard", "entries"]
        )


def _filter_shared_buckets(blocks: pa.Table) -> pa.Table:
    entries = RaggedArray.of_bytes(blocks["entries"].combine_chunks()).values.view(
        _ENTRY_DTYPE
    )
    buckets = entries["bucket"].copy()
    nodes = entries["node"].copy()
    if blocks["shard"][0].as_py() < 0:
        return _bucket_member_rows(buckets, nodes)

    order = np.argsort(buckets)
    entry_counts = np.diff(run_offsets(buckets[order]))
    order = order[np.repeat(entry_counts > 1, entry_counts)]
    buckets = buckets[order]
    nodes = nodes[order]
    entry_counts = entry_counts[entry_counts > 1]
    # Duplicates of a text can arrive from several tasks, so a bucket may have more entries than distinct members.
    starts = lengths_to_offsets(entry_counts)[:-1]
    min_nodes = np.minimum.reduceat(nodes, starts)
    max_nodes = np.maximum.reduceat(nodes, starts)
    is_between = (np.repeat(min_nodes, entry_counts) < nodes) & (
        nodes < np.repeat(max_nodes, entry_counts)
    )
    is_large_bucket = np.logical_or.reduceat(is_between, starts)
    is_pair = (min_nodes < max_nodes) & ~is_large_bucket
    in_large_bucket = np.repeat(is_large_bucket, entry_counts)
    pairs = pa.table(
        {
            "bucket": pa.nulls(is_pair.sum(), pa.int64()),
            "node": min_nodes[is_pair],
            "partner": max_nodes[is_pair],
        }
    )
    return pa.concat_tables(
        [pairs, _bucket_member_rows(buckets[in_large_bucket], nodes[in_large_bucket])]
    )


def _bucket_member_rows(buckets: np.ndarray, nodes: np.ndarray) -> pa.Table:
    return pa.table(
        {"bucket": buckets, "node": nodes, "partner": pa.nulls(len(nodes), pa.int64())}
    )

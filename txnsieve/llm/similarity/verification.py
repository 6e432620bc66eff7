"""Verify candidates by exact Jaccard similarity within cells: small sets of texts compared by a single task."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnsieve.llm.kernels.ragged import RaggedArray, chunk_slices, run_offsets
from txnsieve.llm.similarity.components import union_find
from txnsieve.llm.similarity.measure import SimilarityMeasure
from txnsieve.llm.tables import get_shuffle_partitions
from txnsieve.llm.workers import CHUNK_BYTES, Batches, map_batches, rebatch_by_key

_COLUMNS_PER_PRODUCT = 4096


def verified_links(cells: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return (`node`, `other`) edges connecting all similar texts within each cell, given (`cell`, `node`, `text`) rows.

    The edges form a spanning forest rather than listing all pairs, so a cell yields fewer edges than it has texts.
    """
    partitioned = cells.select("cell", "node", "text").repartition(
        get_shuffle_partitions(cells), "cell"
    )
    return map_batches(
        partitioned.sortWithinPartitions("cell"),
        partial(_verify_candidates, measure),
        "node long, other long",
    )


def _verify_candidates(
    measure: SimilarityMeasure, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        cell_offsets = run_offsets(batch["cell"].to_numpy())
        for chunk in chunk_slices(
            RaggedArray.of_bytes(batch["text"]).offsets[cell_offsets], CHUNK_BYTES
        ):
            chunk_offsets = cell_offsets[chunk.start : chunk.stop + 1]
            rows = batch[chunk_offsets[0] : chunk_offsets[-1]]
            sets = measure.elements(measure.shingles(rows["text"]))
            nodes = rows["node"].to_numpy()
            left, right = _find_similar_pairs(
                sets, chunk_offsets - chunk_offsets[0], measure.threshold
            ).T
            matched, roots = union_find(nodes[left], nodes[right])
            yield pa.record_batch(
                [matched[matched != roots], roots[matched != roots]], ["node", "other"]
            )


def _find_similar_pairs(
    sets: RaggedArray, cell_offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the row index pairs within each cell that meet the threshold.

    Most cells hold a single pair, and these are checked in one vectorized pass.
    """
    sizes = np.diff(cell_offsets)
    pairs = cell_offsets[:-1][sizes == 2, None] + np.arange(2)
    pair_sets = sets.take(pairs.reshape(-1))
    concatenated = RaggedArray(pair_sets.values, pair_sets.offsets[::2])
    union_sizes = concatenated.distinct().lengths
    matches = [pairs[(concatenated.lengths - union_sizes) / union_sizes >= threshold]]
    for start, size in zip(
        cell_offsets[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()
    ):
        left, right = np.nonzero(
            jaccard_matrix(sets[start : start + size]) >= threshold
        )
        matches.append(start + np.array([left, right]).T[left < right])
    return np.concatenate(matches)


def jaccard_matrix(sets: RaggedArray) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix of non-empty sets. The diagonal is not meaningful.

    Intersection sizes are the product of the incidence matrix and its transpose, over elements that occur at least twice.
    """
    order = np.argsort(sets.values)
    offsets = run_offsets(sets.values[order])
    frequencies = offsets[1:] - offsets[:-1]
    postings = RaggedArray.of_lengths(
        sets.row_numbers()[order[np.repeat(frequencies > 1, frequencies)]],
        frequencies[frequencies > 1],
    )

    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, len(postings), _COLUMNS_PER_PRODUCT):
        chunk = postings[start : start + _COLUMNS_PER_PRODUCT]
        incidence = np.zeros((len(chunk), len(sets)), np.float32)
        incidence[chunk.row_numbers(), chunk.values] = 1
        overlaps += incidence.T @ incidence
    return overlaps / (np.add.outer(sets.lengths, sets.lengths) - overlaps)

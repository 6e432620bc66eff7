"""BagMinHash (Ertl, 2018): signatures for estimating the weighted Jaccard similarity of multisets.

Weights are discretized into levels 1, 2, 3, ..., which is exact for counts. Each level of each element
generates points from a Poisson process with rate 1. Each point is assigned to a random signature position,
and each position keeps its earliest point. Two signatures match at a position when that point comes from
a level present in both multisets, which happens with probability sum(min) / sum(max).

Levels are not simulated individually. They form the leaves of a binary tree, and the subtrees for levels
1, 2, 3-4, 5-8, ... each run as a single process with their combined rate. Random bits select a leaf of the
subtree for each point, and the point is accepted if that leaf is within the element's weight. A process
stops once it passes the latest point in the signature, so the cost is roughly elements + size * log(size)
instead of total weight * size.
"""

import numpy as np

from txnsieve.llm.kernels.hashing import GOLDEN_GAMMA, mix64
from txnsieve.llm.kernels.ragged import RaggedArray, concat_ranges

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_MAX_DRAWS_PER_BATCH = 32


def bag_minhash_signatures(
    elements: RaggedArray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Compute `size` 32-bit values per row of distinct element hashes, given their positive counts in `weights`."""
    subtree_counts = 1 + np.frexp(weights - 1)[1]
    element_indices = np.repeat(np.arange(len(weights)), subtree_counts)
    heights = concat_ranges(0, subtree_counts).astype(np.uint64)
    level_offsets = (np.uint64(1) << heights) >> 1
    level_counts = np.maximum(level_offsets, 1)
    residual_weights = weights[element_indices].astype(np.uint64) - level_offsets
    seeds = mix64(elements.values[element_indices] + heights)
    row_indices = elements.row_numbers()[element_indices]
    current_times = np.zeros(len(seeds))

    # A point packs its time into the high 32 bits and a random ID into the low 32, so the minimum is the earliest.
    min_points = np.full((len(elements), size), np.iinfo(np.uint64).max, np.uint64)
    num_draws = 0
    while len(seeds):
        draw_indices = (
            num_draws
            + 1
            + np.arange(
                min(max(1, num_draws // 2), _MAX_DRAWS_PER_BATCH), dtype=np.uint64
            )
        )
        random_bits = mix64(seeds + draw_indices[:, None] * GOLDEN_GAMMA)
        leaf_bits = mix64(random_bits)
        times = (
            current_times
            + np.cumsum(-np.log(((random_bits >> 32) + 0.5) / 2**32), axis=0)
            / level_counts
        )
        points = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | leaf_bits >> 32
        )
        positions = row_indices * size + (
            (random_bits & _LOW_32_BITS_MASK) * size >> 32
        ).view(np.int64)
        is_accepted = leaf_bits & (level_counts - 1) < residual_weights
        np.minimum.at(
            min_points.reshape(-1), positions[is_accepted], points[is_accepted]
        )

        active_indices = np.flatnonzero(
            points[-1] >> 32 <= (min_points.max(axis=1) >> 32)[row_indices]
        )
        seeds, level_counts, residual_weights, row_indices, current_times = (
            array[active_indices]
            for array in (seeds, level_counts, residual_weights, row_indices, times[-1])
        )
        num_draws += len(draw_indices)
    return min_points.astype(np.uint32)

"""Vectorized 64-bit hash functions that are deterministic across machines and runs."""

import numpy as np

from txnsieve.llm.kernels.ragged import RaggedArray, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Hash shingles in chunks of this size so the data stays in the fastest CPU caches across passes.
_SHINGLES_PER_STRETCH = 12_288


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that maps similar 64-bit inputs to uncorrelated outputs."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Return a deterministic sequence of `count` pseudorandom odd integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def shingle_hashes(tokens: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of `width` tokens in each row. Shorter rows produce one shingle and empty rows produce none."""
    padding = np.where(tokens.lengths > 0, np.maximum(width - tokens.lengths, 0), 0)
    values = tokens.values
    if padding.any():
        values = np.insert(
            values.astype(np.uint64, copy=False),
            np.repeat(tokens.offsets[1:], padding),
            GOLDEN_GAMMA,
        )
    padded = RaggedArray.of_lengths(values, tokens.lengths + padding)

    tail_lengths = np.minimum(padded.lengths, width - 1)
    is_full_window = np.ones(len(values), bool)
    is_full_window[concat_ranges(padded.offsets[1:] - tail_lengths, tail_lengths)] = (
        False
    )

    hashes = np.empty(len(values) - tail_lengths.sum(), np.uint64)
    write_pos = 0
    for start in range(0, len(values) - width + 1, _SHINGLES_PER_STRETCH):
        window_hashes = _rolling_hashes(
            values[start : start + _SHINGLES_PER_STRETCH + width - 1].astype(
                np.uint64, copy=False
            ),
            width,
        )
        valid_hashes = window_hashes[is_full_window[start : start + len(window_hashes)]]
        hashes[write_pos : write_pos + len(valid_hashes)] = mix64(valid_hashes)
        write_pos += len(valid_hashes)
    return RaggedArray.of_lengths(hashes, padded.lengths - tail_lengths)


def _rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of `width` values."""
    num_windows = len(values) - width + 1
    hashes = values[:num_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + num_windows]
    return hashes

"""Wu-Manber (1994) multi-pattern search over word sequences, using words as the alphabet.

The input is split into lanes whose cursors advance together, so each search step is a single vectorized
NumPy operation over all lanes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from txnsieve.llm.kernels.hashing import GOLDEN_GAMMA
from txnsieve.llm.kernels.ragged import concat_ranges
from txnsieve.llm.kernels.words import TokenizedTexts

_MAX_BLOCK_WORDS = 3
_LANE_WORDS = 64
_SLOTS_PER_PATTERN = 16


def _block_slots(
    word_hashes: np.ndarray, last_indices: np.ndarray, block_size: int, table_bits: int
) -> np.ndarray:
    """Return the hash table slots of the word blocks ending at `last_indices` (inclusive)."""
    block_hashes = word_hashes[last_indices] * GOLDEN_GAMMA
    for offset in range(1, block_size):
        block_hashes = (
            block_hashes + word_hashes[last_indices - offset]
        ) * GOLDEN_GAMMA
    return (block_hashes >> 64 - table_bits).view(np.int64)


def _bucket_keys(suffix_slots: np.ndarray, prefix_hashes: np.ndarray) -> np.ndarray:
    """Build keys that sort patterns by suffix bucket, then by prefix hash."""
    return suffix_slots << 32 | (prefix_hashes >> 32).view(np.int64)


@dataclass(frozen=True)
class PatternTables:
    """Search tables for patterns of `length` words, each identified by the index of its first word in `source`."""

    source: TokenizedTexts
    firsts: np.ndarray
    length: int
    block: int
    bits: int
    shifts: np.ndarray
    bucket_keys: np.ndarray
    bucket_patterns: np.ndarray

    @classmethod
    def build(
        cls,
        source: TokenizedTexts,
        word_hashes: np.ndarray,
        pattern_starts: np.ndarray,
        length: int,
    ) -> PatternTables:
        """Build the shift and bucket tables. `word_hashes` holds the hash of every word in `source`."""
        block_size = min(_MAX_BLOCK_WORDS, (length + 1) // 2)
        table_bits = max(16, (_SLOTS_PER_PATTERN * len(pattern_starts)).bit_length())
        shifts = np.full(
            1 << table_bits, length - block_size + 1, np.min_scalar_type(length)
        )
        for offset in range(block_size - 1, length):
            slots = _block_slots(
                word_hashes, pattern_starts + offset, block_size, table_bits
            )
            shifts[slots] = length - 1 - offset
        keys = _bucket_keys(slots, word_hashes[pattern_starts])
        order = np.argsort(keys)
        return cls(
            source,
            pattern_starts,
            length,
            block_size,
            table_bits,
            shifts,
            keys[order],
            order,
        )

    def search(
        self, tokenized: TokenizedTexts, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of each match. Matches may overlap but never span texts."""
        last_indices = self._stops(word_hashes)
        last_indices = last_indices[
            tokenized.text_of(last_indices)
            == tokenized.text_of(last_indices - self.length + 1)
        ]
        starts = last_indices - self.length + 1

        keys = _bucket_keys(
            _block_slots(word_hashes, last_indices, self.block, self.bits),
            word_hashes[starts],
        )
        low, high = (
            np.searchsorted(self.bucket_keys, keys, side) for side in ("left", "right")
        )
        starts = np.repeat(starts, high - low)
        pattern_indices = self.bucket_patterns[concat_ranges(low, high - low)]

        for offset in range(self.length):
            is_match = pc.equal(
                tokenized.spellings(starts + offset),
                self.source.spellings(self.firsts[pattern_indices] + offset),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            starts = starts[is_match]
            pattern_indices = pattern_indices[is_match]
        return starts, pattern_indices

    def _stops(self, word_hashes: np.ndarray) -> np.ndarray:
        """Find candidate match end positions, using the shift table to skip most other positions."""
        cursors = np.arange(self.length - 1, len(word_hashes), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(word_hashes))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _block_slots(word_hashes, cursors, self.block, self.bits)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

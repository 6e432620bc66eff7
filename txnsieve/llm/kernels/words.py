"""Tokenize a batch of texts into words and hash them without allocating Python strings.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txnsieve.llm.kernels.hashing import GOLDEN_GAMMA, mix64, shingle_hashes
from txnsieve.llm.kernels.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    unaligned_uint64_view,
)

# Maps each byte to its lowercase form, or to 0 if it is a word separator.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word `i` is `letters[starts[i]:ends[i]]`, and text `t` spans words [`offsets[t]`, `offsets[t + 1]`)."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        raw = RaggedArray.of_bytes(texts)
        normalized = np.frombuffer(
            raw.values.tobytes().translate(_NORMALIZATION_TABLE) + bytes(8), np.uint8
        )
        in_word = normalized != 0
        continues_word = np.zeros(len(normalized) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[raw.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(normalized, starts, ends, np.searchsorted(starts, raw.offsets))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the normalized bytes of the given words."""
        lengths = self.ends[word_indices] - self.starts[word_indices]
        return RaggedArray.of_lengths(
            self.letters[concat_ranges(self.starts[word_indices], lengths)], lengths
        ).to_binary()

    def hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks."""
        uint64_view = unaligned_uint64_view(self.letters)

        def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]

        hashes = mix64(read_chunks(self.starts, self.ends))
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        extra_chunk_counts = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        chunk_indices = concat_ranges(1, extra_chunk_counts)
        chunk_hashes = mix64(
            read_chunks(
                self.starts[word_indices] + 8 * chunk_indices, self.ends[word_indices]
            )
            + chunk_indices.astype(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
        )
        return hashes


def word_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Hash each window of `width` words in each text. A text with fewer words produces a single shingle."""
    tokenized = TokenizedTexts.of(texts)
    return shingle_hashes(RaggedArray(tokenized.hashes(), tokenized.offsets), width)

"""Variable-length rows stored in one flat NumPy array, matching Arrow's layout for strings and lists."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def chunk_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of whole rows with at most `max_values` values each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> RaggedArray:
        return cls(values, lengths_to_offsets(np.asarray(lengths, np.int64)))

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> RaggedArray:
        """Group `values` into `num_rows` rows by row index, preserving their order within each row."""
        return cls.of_lengths(
            values[np.argsort(row_indices, kind="stable")],
            np.bincount(row_indices, minlength=num_rows),
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes of Arrow strings. Nulls become empty rows."""
        if not len(texts):
            return cls.of_lengths(np.empty(0, np.uint8), [])
        raw = texts.cast(pa.large_binary())
        raw = raw.fill_null(b"") if raw.null_count else raw
        _, offsets, data = raw.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(raw) + 1, 8 * raw.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> RaggedArray:
        strings = decode_strings(texts)
        return cls.of_lengths(
            np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"),
            [*map(len, strings)],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, row_slice: slice) -> RaggedArray:
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts within the row."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_boundary = np.ones(len(sorted_rows.values) + 1, bool)
        np.not_equal(
            sorted_rows.values[1:], sorted_rows.values[:-1], out=is_boundary[1:-1]
        )
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(
            sorted_rows.values[boundaries[:-1]],
            np.searchsorted(boundaries, self.offsets),
        ), np.diff(boundaries)

    def distinct(self) -> RaggedArray:
        return self.tally()[0]

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return the bytes of each row as an Arrow binary array, without copying the values."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        data = pa.py_buffer(self.values.view(np.uint8))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode Arrow strings to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    raw = RaggedArray.of_bytes(texts)
    data = raw.values.tobytes()
    return [
        data[start:end].decode(errors="replace")
        for start, end in pairwise(raw.offsets.tolist())
    ]


def text_chunk_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts with roughly `target_bytes` bytes each."""
    return chunk_slices(RaggedArray.of_bytes(texts).offsets, target_bytes)


def unaligned_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of `data` where item `i` is the little-endian uint64 starting at byte `i`."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

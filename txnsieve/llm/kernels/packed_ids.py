"""A bit-packed file format that stores token IDs at the smallest fixed bit width.

File layout (all little-endian):

    blocks            BLOCK_IDS tokens each (the last may have fewer), LSB first and byte-aligned
    block offsets     uint64 per block plus an end offset: the block's byte offset in the file
    document offsets  uint64 per document plus an end offset: the number of tokens preceding the document
    document IDs      int64 per document
    footer            see _FOOTER

Documents with a null ID come first, and their count is stored in the footer.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from txnsieve.llm.kernels.ragged import (
    RaggedArray,
    lengths_to_offsets,
    unaligned_uint64_view,
)

BLOCK_IDS = 65_536

_MAGIC = b"TOKBITS1"
# Token count, document count, null document ID count, tokens per block, bits per token, magic bytes.
_FOOTER = struct.Struct("<QQQII8s")


def bits_for(id_count: int) -> int:
    """Return the minimum bit width needed for IDs from 0 to `id_count` - 1."""
    return max(1, (id_count - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(f"the ids do not fit {bits} bits")
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits].reshape(-1), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack `count` token IDs from `data`, starting at `bit_offset`."""
    starts = np.arange(count, dtype=np.uint64) * bits + bit_offset
    words = unaligned_uint64_view(np.frombuffer(data + bytes(8), np.uint8))
    return (
        words[(starts >> 3).view(np.int64)] >> (starts & 7) & (1 << bits) - 1
    ).astype("<u4")


def write_file(
    out: pa.NativeFile, batches: Iterable[tuple[pa.Array, RaggedArray]], bits: int
) -> tuple[int, int]:
    """Stream batches of (document IDs, token IDs) to a file and return the document and token counts."""
    doc_id_chunks = [pa.array([], pa.int64())]
    lengths = [np.empty(0, np.int64)]
    block_sizes = []
    pending = np.empty(0, np.uint32)
    for doc_ids, token_ids in batches:
        doc_id_chunks.append(pa.concat_arrays([doc_ids]))
        lengths.append(token_ids.lengths)
        pending = np.concatenate([pending, token_ids.values])
        while len(pending) >= BLOCK_IDS:
            block_sizes.append(out.write(pack(pending[:BLOCK_IDS], bits)))
            pending = pending[BLOCK_IDS:]
    if len(pending):
        block_sizes.append(out.write(pack(pending, bits)))

    doc_ids = pa.concat_arrays(doc_id_chunks)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    for section in (
        lengths_to_offsets(np.array(block_sizes, np.int64)),
        offsets,
        doc_ids.fill_null(0).to_numpy(),
    ):
        out.write(section.astype("<i8").tobytes())
    out.write(
        _FOOTER.pack(
            offsets[-1], len(doc_ids), doc_ids.null_count, BLOCK_IDS, bits, _MAGIC
        )
    )
    return len(doc_ids), int(offsets[-1])


class PackedFileReader:
    """Random-access reader for an open packed file. Reads only the index and the requested byte ranges."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.id_count, num_docs, num_null_doc_ids, self._block_ids, self.bits, _ = (
            _FOOTER.unpack(footer)
        )

        num_blocks = -(-self.id_count // self._block_ids)
        index_bytes = 8 * (num_blocks + 1 + 2 * num_docs + 1)
        index = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._block_offsets, self.doc_offsets, doc_ids = np.split(
            index, [num_blocks + 1, num_blocks + num_docs + 2]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(num_docs) < num_null_doc_ids)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token IDs at positions [`start`, `end`)."""
        if not 0 <= start <= end <= self.id_count:
            raise IndexError(f"the file holds {self.id_count} ids")
        chunks = [np.empty(0, "<u4")]
        while start < end:
            block_index, pos_in_block = divmod(start, self._block_ids)
            count = min(end - start, self._block_ids - pos_in_block)
            byte_offset, bit_offset = divmod(pos_in_block * self.bits, 8)
            data = self._file.read_at(
                (bit_offset + count * self.bits + 7) // 8,
                self._block_offsets[block_index] + byte_offset,
            )
            chunks.append(unpack(data, self.bits, count, bit_offset))
            start += count
        return np.concatenate(chunks)

    def documents(self, doc_slice: slice) -> RaggedArray:
        """Read the token IDs of a range of documents, selected by their position in this file."""
        offsets = self.doc_offsets[doc_slice.start : doc_slice.stop + 1]
        return RaggedArray(
            self.ids(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
        )

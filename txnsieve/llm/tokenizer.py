"""Tokenization with the `tokenizers` library, encoding each distinct pre-token once instead of each text.

A BPE tokenizer splits a text into pre-tokens and encodes each independently, and a few pre-tokens make
up most of any corpus. This module splits texts using a lookup table of byte pairs that are guaranteed
pre-token boundaries, and the library encodes the segments. Anything the table cannot split, such as a
contraction or a run of digits, is left for the library to split, so the token IDs always match the
library's exactly. Unrecognized tokenizer types get an empty table, so their texts are encoded whole.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from txnsieve.llm.kernels.ragged import RaggedArray, decode_strings, text_chunk_slices
from txnsieve.llm.workers import BATCH_BYTES, make_text_udf

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Size limit for each worker's cache of pre-tokens and their token IDs.
MEMO_BYTES = 32 * 1024 * 1024
_BYTES_PER_ENCODE_CALL = 32 * 1024

# Pre-tokenizer and normalizers used by word-level BPE tokenizers, which drop whitespace between words.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)


def tokenizer_path(name: str = DEFAULT_TOKENIZER, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def _pretoken_boundaries(config: dict) -> np.ndarray:
    """Build a lookup table where `[a, b]` is true if a pre-token always ends between bytes `a` and `b`."""

    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    def is_byte_level(step: dict, use_regex: bool) -> bool:
        return (
            step["type"] == "ByteLevel"
            and not step["add_prefix_space"]
            and step.get("use_regex", True) == use_regex
        )

    def mark_boundaries(before: bytes, after: bytes) -> None:
        boundaries[np.ix_([*before], [*after])] = True

    boundaries = np.zeros((256, 256), bool)
    normalizers = get_steps("normalizer", "normalizers")
    splitters = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = config.get("added_tokens", [])
    if any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip")
    ):
        return boundaries
    if normalizers and any(token["normalized"] for token in added_tokens):
        return boundaries

    splits_words = (
        len(splitters) == 2
        and splitters[0] == _WORD_SPLIT
        and is_byte_level(splitters[1], False)
    )
    if splits_words and all(step in _WORD_NORMALIZERS for step in normalizers):
        mark_boundaries(bytes(range(256)), b" \t\r\n")
    elif len(splitters) == 1 and is_byte_level(splitters[0], True) and not normalizers:
        mark_boundaries(bytes(range(0x21, 0x7F)), b" \t\r\n")
    else:
        return boundaries
    mark_boundaries(
        (string.ascii_letters + string.digits).encode(), string.punctuation.encode()
    )
    for token in added_tokens:
        for pair in pairwise(token["content"].encode()):
            boundaries[pair] = False
    return boundaries


class Encoder:
    """A loaded tokenizer that encodes without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._cuts = _pretoken_boundaries(json.loads(tokenizer_json)).reshape(-1)
        self._known = pa.array([], pa.large_binary())
        self._ids = RaggedArray.of_lengths(np.empty(0, np.uint32), [])

    def id_count(self) -> int:
        """Return the highest token ID plus one."""
        return max(self._library.get_vocab().values()) + 1

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Return the distinct pre-tokens as bytes, and each text as a row of indices into them."""
        text_bytes = RaggedArray.of_bytes(texts)
        is_boundary = np.ones(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = self._cuts[
            text_bytes.values[:-1].astype(np.uint16) << 8 | text_bytes.values[1:]
        ]
        is_boundary[text_bytes.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        encoded = (
            RaggedArray(text_bytes.values, offsets).to_binary().dictionary_encode()
        )
        return encoded.dictionary, RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(offsets, text_bytes.offsets)
        )

    def pieces(self, pre_tokens: pa.Array) -> RaggedArray:
        """Return the token IDs of each pre-token."""
        ids, lengths = [], []
        for chunk_slice in text_chunk_slices(pre_tokens, _BYTES_PER_ENCODE_CALL):
            chunk = decode_strings(pre_tokens[chunk_slice])
            encoding = self._library.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            lengths += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(chunk)
            ).tolist()
        return RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), np.uint32), lengths
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text. A null text yields an empty row."""
        cache_indices = self._memo_rows(texts)
        ids = self._ids.take(cache_indices.values)
        return RaggedArray(ids.values, ids.offsets[cache_indices.offsets])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        cache_indices = self._memo_rows(texts)
        return RaggedArray(
            self._ids.lengths[cache_indices.values], cache_indices.offsets
        ).sums()

    def _memo_rows(self, texts: pa.Array) -> RaggedArray:
        """Cache any new pre-tokens and return the cache indices of each text's pre-tokens."""
        if (
            self._known.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > MEMO_BYTES
        ):
            # Frequent pre-tokens tend to be cached early, so evict the newer half.
            older_half = slice(0, len(self._known) // 2)
            self._known, self._ids = self._known[older_half], self._ids[older_half]
        distinct, pre_token_indices = self.pre_tokens(texts)
        positions = (
            pc.index_in(self._known, distinct).fill_null(len(distinct)).to_numpy()
        )
        cache_indices = np.full(len(distinct) + 1, -1)
        cache_indices[positions] = np.arange(len(positions))

        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_ids = self.pieces(distinct.take(cache_misses))
        offsets = np.concatenate(
            [self._ids.offsets, self._ids.offsets[-1] + new_ids.offsets[1:]]
        )
        ids = RaggedArray(np.concatenate([self._ids.values, new_ids.values]), offsets)
        self._known, self._ids = (
            pa.concat_arrays([self._known, distinct.take(cache_misses)]),
            ids,
        )
        return RaggedArray(
            cache_indices[pre_token_indices.values], pre_token_indices.offsets
        )


@lru_cache(maxsize=1)
def _load(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


class BroadcastTokenizer:
    """A tokenizer read on the driver and broadcast, so executors need no local copy of the file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encoder(self) -> Encoder:
        """Return the process-local encoder, whose cache is reused across tasks."""
        return _load(self._definition.value)

    def length(self, text: Column | str) -> Column:
        """Count the tokens in `text` without a shuffle. Returns 0 for null."""
        return make_text_udf(
            lambda texts: pa.array(self.encoder().count(texts)), "long", BATCH_BYTES
        )(text)

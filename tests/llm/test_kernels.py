"""Test the NumPy kernels against pure-Python reference implementations on generated input."""

import io
import json
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import reference_components, shingles, words
from txnsieve.llm import tokenizer as tokenizer_module
from txnsieve.llm.kernels import hashing, packed_ids
from txnsieve.llm.kernels.bag_minhash import bag_minhash_signatures
from txnsieve.llm.kernels.hashing import mix64
from txnsieve.llm.kernels.ragged import RaggedArray, decode_strings, chunk_slices
from txnsieve.llm.kernels.words import TokenizedTexts, word_shingles
from txnsieve.llm.line_dedup import CharShingleJaccard
from txnsieve.llm.near_duplicates import WeightedWordJaccard
from txnsieve.llm.similarity.components import union_find
from txnsieve.llm.similarity.verification import jaccard_matrix
from txnsieve.llm.tokenizer import Encoder, tokenizer_path
from txnsieve.llm.workers import rebatch_by_key

fast_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
text_lists_strategy = st.lists(
    st.none() | st.text("abAB1 .\né😀\x00", max_size=60) | st.text(max_size=20),
    max_size=6,
)


def make_sliced_string_array(values: list) -> pa.Array:
    return pa.array(["skipped", *values], pa.string())[1:]


@fast_settings
@given(text_lists_strategy)
def test_word_tokenization_matches_reference_without_hash_collisions(texts):
    tokenized = TokenizedTexts.of(make_sliced_string_array(texts))
    tokens = decode_strings(tokenized.spellings(np.arange(len(tokenized.starts))))
    assert [
        tokens[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ] == [*map(words, texts)]
    assert (
        len(set(tokens))
        == len(set(tokenized.hashes()))
        == len(set(zip(tokens, tokenized.hashes())))
    )


@fast_settings
@given(text_lists_strategy, st.integers(1, 5))
def test_shingles_map_one_to_one_to_hashes(texts, width):
    hashes = word_shingles(make_sliced_string_array(texts), width)
    expected = [shingles(words(text), width) for text in texts]
    assert hashes.lengths.tolist() == [*map(len, expected)]
    all_shingles = [shingle for row in expected for shingle in row]
    assert (
        len(set(all_shingles))
        == len(set(hashes.values))
        == len(set(zip(all_shingles, hashes.values)))
    )


@fast_settings
@given(text_lists_strategy, st.integers(1, 5), st.integers(1, 9))
def test_shingle_hashes_are_independent_of_chunk_size(texts, width, chunk_size):
    code_points = RaggedArray.of_code_points(make_sliced_string_array(texts))
    expected = hashing.shingle_hashes(code_points, width)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hashing, "_SHINGLES_PER_STRETCH", chunk_size)
        assert (
            hashing.shingle_hashes(code_points, width).to_lists() == expected.to_lists()
        )


@fast_settings
@given(
    st.lists(
        st.text("ab ", min_size=1, max_size=40).filter(str.strip),
        min_size=2,
        max_size=5,
    )
)
def test_jaccard_matrix_is_exact_for_word_multisets_and_char_sets(texts):
    for measure, count_shingles in (
        (WeightedWordJaccard(width=2), lambda text: Counter(shingles(words(text), 2))),
        (CharShingleJaccard(width=3), lambda text: Counter(set(shingles(text, 3)))),
    ):
        similarities = jaccard_matrix(
            measure.elements(measure.shingles(make_sliced_string_array(texts)))
        )
        for i, text in enumerate(texts[1:], 1):
            assert (
                similarities[0, i]
                == (count_shingles(texts[0]) & count_shingles(text)).total()
                / (count_shingles(texts[0]) | count_shingles(text)).total()
            )


@pytest.mark.parametrize(
    "left, right",
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1], [3]),
        ([5, 1000, 7], [6, 300, 0]),
        ([1] * 50, [10] * 50),
        (range(40), range(40, 0, -1)),
    ],
)
def test_bag_minhash_match_rate_estimates_weighted_jaccard(left, right):
    weights = np.array([left, right])
    match_rates = []
    for trial in range(60):
        hashes = mix64(
            np.arange(weights.shape[1], dtype=np.uint64) + np.uint64(1000 * trial + 1)
        )
        elements = RaggedArray.of_lengths(
            np.tile(hashes, 2)[weights.ravel() > 0], (weights > 0).sum(axis=1)
        )
        left_signature, right_signature = bag_minhash_signatures(
            elements, weights[weights > 0], 240
        )
        match_rates.append((left_signature == right_signature).mean())
    exact_jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    expected_std = np.sqrt(exact_jaccard * (1 - exact_jaccard) / 240)
    assert np.mean(match_rates) == pytest.approx(
        exact_jaccard, abs=4 * expected_std / np.sqrt(60)
    )
    assert np.std(match_rates) == pytest.approx(expected_std, rel=0.35)


@fast_settings
@given(st.lists(st.tuples(st.integers(-12, 12), st.integers(-12, 12)), max_size=25))
def test_union_find_root_is_smallest_node_in_component(edges):
    nodes, roots = union_find(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = reference_components(
        {node for edge in edges for node in edge},
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )
    assert dict(zip(nodes.tolist(), roots.tolist())) == expected


def test_chunking_and_rebatching_never_split_rows_or_key_groups():
    assert [
        (chunk.start, chunk.stop)
        for chunk in chunk_slices(np.array([0, 2, 4, 4, 20, 21]), 4)
    ] == [(0, 3), (3, 4), (4, 5)]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2, 3, 3])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2],
        [3, 3],
    ]


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_packed_ids_use_given_bit_width_and_support_random_access(bits, monkeypatch):
    monkeypatch.setattr(packed_ids, "BLOCK_IDS", 64)
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000, np.uint32)
    buffer = io.BytesIO()
    rows = RaggedArray.of_lengths(ids, [0, 700, 300])
    assert packed_ids.write_file(
        buffer, [(pa.array([None, 4]), rows[0:2]), (pa.array([9]), rows[2:3])], bits
    ) == (3, 1000)
    assert 0 < buffer.tell() - 1000 * bits / 8 < 250

    reader = packed_ids.PackedFileReader(pa.BufferReader(buffer.getvalue()))
    assert reader.doc_ids.to_pylist() == [None, 4, 9]
    assert reader.documents(slice(2, 3)).values.tolist() == ids[700:].tolist()
    for start, end in [(0, 0), (0, 1000), (63, 65), (129, 517), (999, 1000)]:
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()


def test_rejects_overflowing_ids_and_truncated_files():
    assert [*map(packed_ids.bits_for, (1, 2, 3, 256, 257, 49_408))] == [
        1,
        1,
        2,
        8,
        9,
        16,
    ]
    with pytest.raises(ValueError, match="do not fit"):
        packed_ids.pack(np.array([8]), 3)
    with pytest.raises(ValueError, match="not a complete file"):
        packed_ids.PackedFileReader(pa.BufferReader(bytes(100)))


TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"aZ9.,'<|> \n\t\r\x0b\x1f\x85\xa0 　éßΣİ̸́=😀",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pre_token_encoding_matches_tokenizers_library(name, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "MEMO_BYTES", 20_000)
    encoder = Encoder(Path(tokenizer_path(name)).read_text())
    reference = Tokenizer.from_file(tokenizer_path(name))
    assert len(encoder.pre_tokens(pa.array(["a b, a b"]))[1].values) == 5

    @settings(fast_settings, max_examples=600)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
            | st.text(),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            row.tolist() for row in encoder.encode(make_sliced_string_array(texts))
        ] == expected
        assert encoder.count(make_sliced_string_array(texts)).tolist() == [
            *map(len, expected)
        ]

    assert_matches_reference()


def test_unrecognized_tokenizer_config_falls_back_to_whole_text_encoding():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config))
    text = "Hello, wide\nworld"
    assert decode_strings(encoder.pre_tokens(pa.array([text]))[0]) == [text]
    assert (
        encoder.encode(pa.array([text])).values.tolist()
        == Tokenizer.from_str(json.dumps(config)).encode(text).ids
    )

"""Test sequence packing with hand-computed cases, a brute-force reference and packing invariants."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, to_row_counter, documents
from txnsieve.llm import packing
from txnsieve.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    pack_documents,
    pack_lengths,
)
from txnsieve.llm.queries import packed_sequences

COSTS = {4: 5.0, 10: 10.0, 20: 24.0}


def assert_valid_packing(pieces: list, doc_lengths: list[tuple]) -> float:
    """Assert that each token is in exactly one bin and each bin has minimal capacity. Return the utilization ratio."""
    max_length = max(SEQUENCE_COSTS)
    expected_pieces = [
        (doc_id, start, min(max_length, size - start))
        for doc_id, size in doc_lengths
        for start in range(0, size, max_length)
    ]
    assert Counter(
        (piece.doc_id, piece.first_token, piece.n_tokens) for piece in pieces
    ) == Counter(expected_pieces)
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.bin_offset):
        assert piece.bin_offset == sum(
            previous.n_tokens for previous in bins[piece.bin_id]
        )
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        bin_tokens = sum(piece.n_tokens for piece in bin_pieces)
        min_capacity = min(length for length in SEQUENCE_COSTS if length >= bin_tokens)
        assert {(piece.bin_tokens, piece.capacity) for piece in bin_pieces} == {
            (bin_tokens, min_capacity)
        }
    return sum(size for _, size in doc_lengths) / sum(
        bin_pieces[0].capacity for bin_pieces in bins.values()
    )


def test_best_fit_opens_cheapest_bins_and_shrinks_them_to_fit():
    # 13 needs capacity 20; 8 opens capacity 10, the cheapest per token. 4 fits only the first bin; 2 fills the second.
    assert pack_best_fit([13, 8, 4, 2], COSTS) == (
        [0, 1, 0, 1],
        [0, 0, 13, 8],
        [20, 10],
        [17, 10],
    )
    # With only 3 tokens remaining, capacity 4 is the cheapest.
    assert pack_best_fit([10, 3], COSTS).capacities == [10, 4]
    # The first bin opens at capacity 20 based on the remaining token count. No other piece fits, so it shrinks.
    assert pack_best_fit([11, 11], {12: 13.0, 20: 20.0}).capacities == [12, 12]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_matches_brute_force_reference(sizes):
    sizes, free_space, expected = sorted(sizes, reverse=True), [], []
    for i, size in enumerate(sizes):
        if all(space < size for space in free_space):
            candidate_lengths = [length for length in COSTS if length >= size]
            free_space.append(
                min(
                    candidate_lengths,
                    key=lambda length: COSTS[length] / min(length, sum(sizes[i:])),
                )
            )
        expected.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, COSTS).bins == expected


def test_sample_packs_with_high_utilization_and_multiple_sequence_lengths(
    spark, sample_dir, sample_texts, plain_ids
):
    pieces = packed_sequences(spark, sample_dir).collect()
    assert (
        assert_valid_packing(
            pieces,
            [
                (doc_id, len(plain_ids(text)) + 1)
                for doc_id, text in sample_texts.items()
            ],
        )
        > 0.98
    )
    assert len({piece.capacity for piece in pieces}) >= 3


def test_sharded_packing_of_edge_case_rows_is_independent_of_partitioning(
    spark, tokenizer, plain_ids, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 8)
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    pieces = pack_documents(docs, tokenizer).collect()
    assert_valid_packing(
        pieces, [(doc_id, len(plain_ids(text)) + 1) for doc_id, text in EDGE_CASE_ROWS]
    )
    assert to_row_counter(pack_documents(docs.repartition(2), tokenizer)) == Counter(
        map(tuple, pieces)
    )


def test_duplicate_rows_do_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 1_000)
    pieces = pack_lengths(
        spark.range(10_000).selectExpr("7 AS doc_id", "300 AS n_tokens")
    ).collect()
    assert_valid_packing(pieces, [(7, 300)] * 10_000)
    assert max(Counter(piece.bin_id >> 32 for piece in pieces).values()) < 2_500


def test_documents_without_tokens_have_no_bin(spark):
    lengths_df = spark.createDataFrame(
        [(1, 0), (2, None), (3, -5), (4, 3)], "doc_id long, n_tokens long"
    )
    unassigned_rows = [
        (doc_id, 0, 0, 0, None, None, None, None) for doc_id in (1, 2, 3)
    ]
    assert to_row_counter(pack_lengths(lengths_df, COSTS)) == Counter(
        [*unassigned_rows, (4, 0, 0, 3, 0, 0, 4, 3)]
    )
    assert pack_lengths(lengths_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="sequence length"):
        pack_lengths(lengths_df, {})

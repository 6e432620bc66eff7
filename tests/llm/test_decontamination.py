"""Test benchmark decontamination against a brute-force n-gram search."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_row_counter,
    documents,
    generate_text,
    shingles,
    words,
)
from txnsieve.llm import decontamination
from txnsieve.llm.decontamination import (
    NgramIndex,
    drop_contaminated,
    with_benchmark_overlap,
)
from txnsieve.llm.queries import benchmark_leaks
from txnsieve.llm.tables import read_benchmark

BENCHMARK_ITEMS = [
    (10, generate_text("item", 25)),
    (9, generate_text("item", 12)),
    (9, "ONE"),
    (None, generate_text("twice", 11)),
    (3, None),
    (4, "..."),
    (5, LONG_TEXT[-500:]),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (20, f"Before: {generate_text('item', 14).upper()}; after"),
    (21, generate_text("item", 9)),
]


def build_reference_matcher(items: list[tuple], width: int = 10):
    """Return a function that maps a text to its word count, matched word positions and matching item IDs."""
    ids_by_ngram = {}
    for item_id, item_text in items:
        for ngram in shingles(words(item_text), width):
            ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_lengths = {*map(len, ids_by_ngram)}

    def find_overlap(text: str | None) -> tuple:
        tokens = words(text)
        matched_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if matching_ids := ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    item_ids |= matching_ids
        return (
            len(tokens),
            tuple(sorted(matched_positions)),
            tuple(sorted(map(str, item_ids - {None}))),
        )

    return find_overlap


def sentence_strategy(max_words: int):
    vocabulary = st.sampled_from(["a", "A", "b", "é", "averylongword1", "-"])
    return st.none() | st.lists(vocabulary, max_size=max_words).map(" ".join)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(sentence_strategy(14), max_size=5),
    st.lists(sentence_strategy(150), max_size=4),
    st.sampled_from([1, 3, 6, 10]),
)
def test_ngram_index_matches_brute_force(items, texts, width):
    columns = {"item_id": [str(i) for i in range(len(items))], "text": items}
    table = pa.table(
        {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )
    actual = (
        NgramIndex.build(table, width).overlap(pa.array(texts, pa.string())).to_pylist()
    )
    find_overlap = build_reference_matcher(list(enumerate(items)), width)
    assert [
        (row["n_words"], tuple(row["hit_words"]), tuple(row["item_ids"]))
        for row in actual
    ] == [*map(find_overlap, texts)]


def test_sample_benchmark_leaks_match_brute_force(spark, sample_dir, sample_texts):
    find_overlap = build_reference_matcher(read_benchmark(spark, sample_dir).collect())
    expected = Counter()
    for doc_id, text in sample_texts.items():
        n_words, matched_positions, item_ids = find_overlap(text)
        expected[
            doc_id,
            n_words,
            len(matched_positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(matched_positions),
        ] += 1
    assert to_row_counter(benchmark_leaks(spark, sample_dir)) == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("index_bytes", [decontamination.BYTES_PER_INDEX, 500])
def test_overlap_handles_edge_cases_with_single_and_multiple_indexes(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "BYTES_PER_INDEX", index_bytes)
    docs = documents(spark, ROWS, clashing=True)
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    result = with_benchmark_overlap(docs, benchmark_df)
    assert result.columns == [*docs.columns, "overlap"]
    actual = Counter(
        (row.doc_id, row.overlap[0], *map(tuple, row.overlap[1:]))
        for row in result.collect()
    )
    assert actual == Counter(
        (doc_id, *build_reference_matcher(BENCHMARK_ITEMS)(text))
        for doc_id, text in ROWS
    )
    assert (20, 16, tuple(range(1, 15)), ("10", "9")) in actual


def test_drop_contaminated_keeps_only_clean_documents(spark):
    docs = documents(spark, ROWS, clashing=True)
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    clean_df = drop_contaminated(
        docs.withColumnRenamed("found", "overlap"), benchmark_df
    )
    assert len(clean_df.columns) == 2 + len(CONFLICTING_COLUMN_NAMES)
    expected = Counter(
        (doc_id, "extra") for doc_id, _ in ROWS if doc_id not in (5, 7, 9, 20)
    )
    assert to_row_counter(clean_df, "doc_id", "overlap") == expected
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(ROWS)
    assert drop_contaminated(documents(spark, []), benchmark_df).collect() == []

"""Test token counts and token files against whole-text encoding with the tokenizers library."""

import struct
import zlib
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, to_row_counter, documents, nulls_first
from txnsieve.llm import token_counts
from txnsieve.llm.queries import document_token_counts, token_file_index
from txnsieve.llm.token_counts import count_tokens
from txnsieve.llm.token_files import (
    open_token_file,
    read_token_files,
    write_token_files,
)
from txnsieve.operators import lookup


def test_sample_token_counts_match_reference(
    spark, sample_dir, sample_texts, plain_ids
):
    counts = {
        doc_id: (len(text.encode()), len(plain_ids(text)))
        for doc_id, text in sample_texts.items()
    }
    expected = Counter(
        (doc_id, n_bytes, n_tokens, n_tokens > 2048)
        for doc_id, (n_bytes, n_tokens) in counts.items()
    )
    assert to_row_counter(document_token_counts(spark, sample_dir)) == expected


@pytest.mark.parametrize("frequent", [0, 300])
def test_edge_case_token_counts_with_shuffle_join(
    spark, tokenizer, plain_ids, monkeypatch, frequent
):
    monkeypatch.setattr(token_counts, "FREQUENT_PRE_TOKENS", frequent)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    expected = Counter(
        (doc_id, len((text or "").encode()), len(plain_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        to_row_counter(
            count_tokens(documents(spark, EDGE_CASE_ROWS, clashing=True), tokenizer)
        )
        == expected
    )


def test_sample_token_file_index_matches_reference(
    spark, sample_dir, sample_texts, plain_ids
):
    expected, start = Counter(), 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = [*plain_ids(text), 2]
        expected[
            doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        ] += 1
        start += len(ids)
    assert to_row_counter(token_file_index(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip_through_multiple_token_files(
    spark, tokenizer, plain_ids, tmp_path
):
    session = spark.newSession()
    output_dir = tmp_path / "token files"
    eos_id = 70_000
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(session, EDGE_CASE_ROWS, clashing=True)
    manifest = (
        write_token_files(docs, str(output_dir), tokenizer, eos_id)
        .orderBy("number")
        .collect()
    )
    assert len(manifest) > 1
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "manifest",
        *[entry.file for entry in manifest],
    ]

    expected, all_ids = [], []
    for doc_id, text in sorted(
        EDGE_CASE_ROWS, key=lambda row: [*map(nulls_first, row)]
    ):
        ids = [*plain_ids(text), eos_id]
        expected.append((doc_id, len(all_ids), len(ids), ids))
        all_ids += ids
    assert [
        *map(
            tuple, read_token_files(session, str(output_dir)).orderBy("start").collect()
        )
    ] == expected

    with open_token_file((output_dir / manifest[-1].file).as_uri()) as reader:
        assert reader.bits == 17
        assert (
            reader.ids(65_000, 66_000).tolist()
            == all_ids[manifest[-1].start :][65_000:66_000]
        )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), tokenizer, eos_id)


def test_empty_table_produces_no_counts_or_token_files(spark, tokenizer, tmp_path):
    assert count_tokens(documents(spark, []), tokenizer).collect() == []
    assert (
        write_token_files(documents(spark, []), str(tmp_path), tokenizer, 2).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []

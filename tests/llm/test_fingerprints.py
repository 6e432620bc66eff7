"""Test document sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    shingles,
    words,
)
from txnsieve.llm.__main__ import main
from txnsieve.llm.fingerprints import (
    SketchConfig,
    downsample_sketch,
    estimate_containment,
    from_hex,
    merge,
    merge_sketches_by_group,
    estimate_jaccard,
    compute_sketch,
    to_hex,
)

UNSAMPLED_CONFIG = SketchConfig(one_in=1)


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    sketches_df = docs.select(
        "text",
        compute_sketch("text", UNSAMPLED_CONFIG).alias("every"),
        compute_sketch("text").alias("some"),
    )
    derived_columns = [
        downsample_sketch("every", SketchConfig()),
        from_hex(to_hex("some")),
        estimate_jaccard("some", "some"),
    ]
    rows = sketches_df.select("*", *derived_columns).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, all_hashes, sampled, downsampled, round_tripped, self_similarity in rows:
        assert len(all_hashes) == len(set(shingles(words(text), 5)))
        assert (
            sampled
            == downsampled
            == round_tripped
            == sorted(value for value in all_hashes if value < 2**60)
        )
        assert self_similarity == 1
    assert documents(spark, []).select(compute_sketch("text")).collect() == []


def test_estimates_containment_and_jaccard_for_equal_and_unequal_lengths(spark):
    excerpt = LONG_TEXT[:12_000]
    pairs = [
        (excerpt, LONG_TEXT),
        (f"{excerpt} {generate_text('own', 2000)}", LONG_TEXT),
        (generate_text("own", 2000), LONG_TEXT),
        (replace_random_words(LONG_TEXT, 1, 3000), LONG_TEXT),
    ]
    sketches_df = spark.createDataFrame(pairs, "a string, b string").select(
        compute_sketch("a").alias("a"), compute_sketch("b").alias("b")
    )
    estimates = sketches_df.select(
        estimate_containment("a", "b"), estimate_jaccard("a", "b")
    ).collect()
    for (containment, jaccard), texts in zip(estimates, pairs):
        shingles_a, shingles_b = (set(shingles(words(text), 5)) for text in texts)
        assert containment == pytest.approx(
            len(shingles_a & shingles_b) / len(shingles_a), abs=0.06
        )
        assert jaccard == pytest.approx(
            len(shingles_a & shingles_b) / len(shingles_a | shingles_b), abs=0.02
        )


def test_merged_partial_sketches_equal_full_text_sketch(spark):
    tokens = generate_text("whole", 900).split()
    docs = documents(
        spark,
        enumerate([" ".join(tokens[:504]), " ".join(tokens[500:]), " ".join(tokens)]),
    )
    sketches_df = docs.select(
        (col("doc_id") == 2).alias("is_whole"), compute_sketch("text").alias("hashes")
    )
    first, second, expected = [row.hashes for row in sketches_df.collect()]
    assert spark.range(1).select(merge(lit(first), lit(second))).first()[0] == expected
    merged = merge_sketches_by_group(sketches_df, "hashes", ["is_whole"]).collect()
    assert sorted(row.hash for row in merged if not row.is_whole) == expected


def test_cli_writes_identical_sketches_for_identical_texts(
    spark, sample_dir, sample_texts, tmp_path
):
    main(
        [
            "document_sketches",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "sketches"),
        ]
    )
    sketch_by_id = dict(spark.read.parquet(str(tmp_path / "sketches")).collect())
    sketch_by_text = {}
    assert all(
        sketch_by_text.setdefault(text, sketch_by_id[doc_id]) == sketch_by_id[doc_id]
        for doc_id, text in sample_texts.items()
    )
    assert len({tuple(hashes) for hashes in sketch_by_id.values()}) > 0.95 * len(
        sketch_by_text
    )

"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from txnsieve.llm.tables import materialize


def wrap_lines(text: str, words_per_line: int) -> str:
    words = text.split()
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


def write_data_dir(spark, data_dir, rows: list[tuple]) -> str:
    docs = documents(spark, rows, clashing=True)
    labelled_df = docs.withColumn("lang", when(col("doc_id") >= 100, "aa"))
    labelled_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark_df = spark.createDataFrame(
        [(1, generate_text("item", 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    body = generate_text("story", 300)
    boilerplate = generate_text("notice", 15)
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ελληνικό κείμενο χωρίς νόημα"),
        (21, f"{wrap_lines(body, 20)}\n{boilerplate}"),
        (22, f"{wrap_lines(body, 20)}\n{boilerplate}"),
        (23, wrap_lines(replace_random_words(body, 1, 2), 75)),
        (24, f"{generate_text('own', 40)}\n{boilerplate}"),
        (25, f"{generate_text('leaking', 40)} {generate_text('item', 12)}"),
        *[(100 + i, generate_text(i, 5 + 4 * i)) for i in range(40)],
    ]
    return write_data_dir(spark, tmp_path_factory.mktemp("planted"), rows)


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    schema, removed_ids = docs.schema, {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_rows, docs = docs.collect(), materialize(stage(spark, docs, planted_dir))
        assert docs.schema == schema
        removed_ids[name] = {row.doc_id for row in input_rows} - {
            row.doc_id for row in docs.collect()
        }
    assert removed_ids == {
        "language_id": {1, 2, 3, 4, 5, 6, 10, 20},
        "line_dedup": {22},
        "near_dedup": {23},
        "decontamination": {25},
    }

    output_rows = docs.collect()
    assert [row.text for row in output_rows if row.doc_id == 24] == [
        generate_text("own", 40)
    ]
    assert len(output_rows) == len(set(output_rows)) and all(
        row.n_chars == len(row.text) and row.others == "extra" for row in output_rows
    )
    assert {row.doc_id for row in pack_stage(spark, docs, planted_dir).collect()} == {
        row.doc_id for row in output_rows
    }


def test_pipeline_packs_deduplicated_sample_documents(spark, sample_dir, sample_texts):
    packed_texts = [
        sample_texts[row.doc_id]
        for row in corpus_pipeline.run(spark, sample_dir).filter("piece = 0").collect()
    ]
    assert (
        0.75 * len(sample_texts)
        < len(packed_texts)
        == len(set(packed_texts))
        < len(sample_texts)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )

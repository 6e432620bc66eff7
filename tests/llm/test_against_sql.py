"""Test that corpus jobs expressible in SQL match their reference queries in DuckDB."""

import pytest

from tests.comparing import assert_tables_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from txnsieve.llm.queries import benchmark_leaks, duplicate_classes
from txnsieve.sources.tables import table_path
from txnsieve.sql import load_sql


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd-corpus"))
    passage = generate_text("passage", 120)
    texts = [
        *(text for _, text in EDGE_CASE_ROWS),
        passage,
        passage.upper(),
        replace_random_words(passage, 1, 2),
        replace_random_words(passage, 2, 9),
    ]
    documents(spark, enumerate(texts)).write.parquet(table_path(data_dir, "documents"))
    items = [
        (10, generate_text("passage", 25)),
        (9, generate_text("passage", 12)),
        (9, "ONE"),
        (None, generate_text("twice", 11)),
        (3, None),
    ]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        table_path(data_dir, "benchmark")
    )
    return data_dir


@pytest.mark.parametrize("job", [benchmark_leaks, duplicate_classes])
@pytest.mark.parametrize("folder", ["larger_dir", "odd_corpus_dir"])
def test_job_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(load_sql(job.__name__), data_dir, ["documents", "benchmark"])
    assert set(expected.columns[-1].to_pylist()) == {
        True,
        False,
    }, "the data gives this job nothing to tell apart"
    assert_tables_equal(job(spark, data_dir), expected)

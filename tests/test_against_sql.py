"""Test that every job with a reference SQL query returns exactly the same result as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_tables_equal, run_sql
from txnsieve.catalog import CATALOG
from txnsieve.sql import has_sql, load_sql


@pytest.mark.parametrize("name", [name for name in CATALOG if has_sql(name)])
def test_job_matches_reference_sql(
    spark, subtests, name, sample_dir, odd_dir, empty_dir
):
    def assert_matches_sql(data_dir: str) -> None:
        expected = run_sql(load_sql(name), data_dir)
        assert (
            expected.num_rows or data_dir == empty_dir
        ), "the data gives this job nothing to find"
        assert_tables_equal(CATALOG[name](spark, data_dir), expected)

    # Single-threaded query planning dominates the runtime on inputs this small, so run the datasets concurrently.
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}
    with ThreadPoolExecutor() as pool:
        futures = {
            dataset: pool.submit(assert_matches_sql, data_dir)
            for dataset, data_dir in data_dirs.items()
        }
    for dataset, future in futures.items():
        with subtests.test(tables=dataset):
            future.result()


@pytest.mark.parametrize("name", [name for name in CATALOG if not has_sql(name)])
def test_job_without_reference_sql_accepts_empty_tables(spark, empty_dir, name):
    assert CATALOG[name](spark, empty_dir).collect() == []

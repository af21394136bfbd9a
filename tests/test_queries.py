"""Check every built-in query against its brute-force reference or its error bounds."""

from importlib import resources

import duckdb
import pyarrow as pa
import pytest

from logloom.plans.listing import all_queries, get_reference_sql
from logloom.sources.catalog import SCHEMAS
from tests.support import samples, tables
from tests.support.harness import (
    assert_query_rows,
    collect_query_rows,
    submit_selected_tests,
    tiny_thresholds,
)
from tests.support.odd import make_edge_case_tables

QUERIES_WITH_SQL = sorted(
    file.stem for file in (resources.files("logloom.plans") / "sql").iterdir()
)


@pytest.fixture(scope="module")
def landed(request, spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    return data_dir, submit_selected_tests(
        request, lambda name: collect_query_rows(spark, name, data_dir)
    )


@pytest.fixture(scope="module")
def odd(request, spark, tmp_path_factory):
    data_dir = samples.write_data_folder(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1)
    )
    with tiny_thresholds(spark):
        return data_dir, submit_selected_tests(
            request, lambda name: collect_query_rows(spark, name, data_dir)
        )


@pytest.fixture(scope="module")
def empty(request, spark, tmp_path_factory):
    data_dir = samples.write_data_folder(tmp_path_factory.mktemp("empty"), {})
    return data_dir, submit_selected_tests(
        request, lambda name: collect_query_rows(spark, name, data_dir)
    )


@pytest.mark.parametrize("name", all_queries())
def test_query_on_landed_tables(landed, name):
    data_dir, futures = landed
    assert_query_rows(name, futures[name].result(), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(landed, name):
    data_dir, futures = landed
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = tables.arrow_to_tuples(
            pa.table(connection.sql(get_reference_sql(name)))
        )
    tables.assert_same_rows(futures[name].result(), expected)


@pytest.mark.parametrize("name", all_queries())
def test_query_on_edge_case_and_skewed_rows(odd, name):
    data_dir, futures = odd
    assert_query_rows(name, futures[name].result(), data_dir)


@pytest.mark.parametrize("name", all_queries())
def test_query_on_empty_tables(empty, name):
    data_dir, futures = empty
    assert_query_rows(name, futures[name].result(), data_dir)

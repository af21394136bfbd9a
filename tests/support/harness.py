"""Test harness for running and validating the built-in queries."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from logloom.operators import counts, graphs, joins, ordered
from logloom.plans.listing import all_queries
from tests.support import bounds, naive, tables


@contextmanager
def tiny_thresholds(spark):
    """Lower all size thresholds so that small inputs exercise the large-data code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "BLOCK_BITS", 4)
        patch.setattr(joins, "ROWS_PER_SLICE", 3)
        patch.setattr(counts, "UPDATES_PER_PIECE", 7)
        patch.setattr(graphs, "LINKS_PER_SLICE", 3)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def submit_selected_tests(request, run_query):
    """Return a ``run_query(name)`` future for each selected test that uses the calling fixture.

    Spark scheduling overhead dominates small queries, so they run concurrently.
    """
    selected_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_items)
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def collect_query_rows(spark, name, data_dir):
    return tables.collect_sorted_rows(all_queries()[name](spark, data_dir))


def assert_query_rows(name, rows, data_dir):
    """Check a query's rows against its error bounds if defined, else its brute-force reference."""
    data = tables.load(data_dir)
    if hasattr(bounds, name):
        getattr(bounds, name)(data, rows)
    else:
        tables.assert_same_rows(rows, getattr(naive, name)(data))

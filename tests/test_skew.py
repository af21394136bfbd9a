"""Test data skew handling: results must be exact, and hot keys must be split across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logloom.operators import joins
from logloom.operators.counts import explode_count_runs
from logloom.operators.graphs import component_stats
from logloom.operators.joins import grid_join, lookup_join
from logloom.operators.ordered import (
    balanced_block_number,
    with_group_offset,
    with_preceding_aggregate,
)
from tests.support.tables import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large", "uncoalesced")


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 10 > 0 THEN 0 WHEN id % 100 > 0 THEN id END"
    return spark.range(2000).selectExpr(
        "id * 3 - 500 AS seq", f"{key_expr} AS key", "hash(id) AS value"
    )


def get_max_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_blockwise_aggregates_match_full_group_window(skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_df = with_preceding_aggregate(
        skewed, "found", F.max, F.col("value"), ["key"], ["seq"]
    )
    offsets_df = with_group_offset(skewed, "found", ["key"], ["seq"])
    assert collect_sorted_rows(preceding_max_df) == collect_sorted_rows(
        skewed.withColumn("found", F.max("value").over(window))
    )
    assert collect_sorted_rows(offsets_df) == collect_sorted_rows(
        skewed.withColumn("found", F.count("*").over(window))
    )
    assert get_max_task_share(offsets_df.filter("found >= 0")) < 0.4


def test_sparse_sequence_is_split_into_few_balanced_blocks(spark):
    sparse_seq_expr = "if(id < 1000, id - shiftleft(1L, 50), id << 40) AS seq"
    df = spark.range(2000).selectExpr("id", sparse_seq_expr)
    block_col = balanced_block_number(df, "seq")
    block_sizes = [size for _, size in df.groupBy(block_col).count().collect()]
    assert len(block_sizes) == 16 and max(block_sizes) < 200
    assert (
        with_group_offset(df, "found", [], ["seq"], blocks=block_col)
        .filter("found = id")
        .count()
        == 2000
    )


def test_salt_bucket_size_scales_with_row_count_to_cover_all_hot_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_SLICE_SHARE", 0.01)
    df = spark.range(2000).selectExpr("if(id < 1500, id % 30, id div 5) AS key")
    replica_counts_df = (
        joins._SkewSalter("slice", df, ["key"])
        .copy(df.distinct())
        .groupBy("key")
        .count()
    )
    assert collect_sorted_rows(replica_counts_df.filter("count > 1")) == [
        (key, 3) for key in range(30)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 1000, 20).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, ["seq"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert get_max_task_share(joined_df) < 0.4


def test_grid_join_returns_each_pair_once(spark, skewed):
    right_df = spark.range(30).selectExpr(
        "id AS other_seq", "if(id < 10, 0, 10) AS key"
    )
    joined_df = grid_join(skewed, right_df, ["key"], ["seq"], ["other_seq"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key")
    )
    assert get_max_task_share(joined_df) < 0.4


def test_long_count_run_is_exploded_across_tasks(spark):
    run_df = spark.sql(
        "SELECT 0L partition_no, 5L offset_no, 'hot' key_text, 1010L total, 1000L updates"
    )
    updates_df = explode_count_runs(run_df, 1000)
    assert collect_sorted_rows(updates_df, "offset_no", "count_value") == [
        (5 + n, 11 + n) for n in range(1000)
    ]
    assert get_max_task_share(updates_df) < 0.4


def test_component_stats_on_long_chain_and_large_star(spark):
    chain_df = spark.range(150).selectExpr("id AS src", "id + 1 AS dst")
    star_df = spark.range(1001, 1500).selectExpr("1000L AS src", "id AS dst")
    components_df = (
        component_stats(chain_df.union(star_df))
        .groupBy("lowest_node", "nodes", "links")
        .count()
    )
    assert collect_sorted_rows(components_df) == [
        (0, 151, 150, 151),
        (1000, 500, 499, 500),
    ]

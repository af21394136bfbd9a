"""Tests for near-duplicate grouping against a brute-force pairwise comparison of shingle sets."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from logloom.llm import crowds, near_duplicates, queries
from logloom.llm.lsh_forest import LshForestConfig, leaf_depths, filter_candidates
from logloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from logloom.llm.shingles import sketch
from logloom.workspace import Scratch
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    random_words,
    with_clashing_columns,
)


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {hash(tuple(words[start : start + width])) for start in starts}


def reference_groups(rows, width):
    shingle_sets = [reference_shingles(row[1], width) for row in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and left
            and 180 * len(left & right) >= 80 * (len(left) + len(right))
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = Counter()
    for row, shingles, label in zip(rows, shingle_sets, labels):
        ids = (
            member[0]
            for member, member_label in zip(rows, labels)
            if member_label == label
        )
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected[row[0], len(shingles), min_id, row[0] == min_id] += 1
    return expected


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def edge_case_texts():
    """Yield texts that are hard to group.

    Covers dense clusters on both sides of the similarity threshold, a shared passage, a transitive
    chain, and pairs at the 80% boundary.
    """
    base = random_words(1, 120)
    passage = random_words(2, 80)
    chain_words = random_words(3, 400).split()
    yield from (apply_random_edits(base, seed, 1 + seed % 5) for seed in range(150))
    yield from (apply_random_edits(random_words(4, 120), seed, 3) for seed in range(60))
    yield from (random_words(4, 120), *[base.upper()] * 30)
    yield from (
        f"{passage} {random_words(100 + seed, 4 + seed % 30)}" for seed in range(90)
    )
    yield from (
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)
    )
    for seed in range(1000, 1060):
        yield random_words(seed, 103)
        yield random_words(seed, 83 - seed % 2)


@pytest.mark.parametrize("tries", [3, 0])
def test_finds_all_matches_in_dense_clusters(spark, monkeypatch, tries):
    monkeypatch.setattr(near_duplicates, "TRIES_IN_CROWDS", tries)
    monkeypatch.setattr(crowds, "BLOCK_WEIGHT", 10_000)
    rows = list(enumerate(edge_case_texts()))
    result = near_duplicate_groups(
        make_documents_df(spark, rows), LshForestConfig(shingle_words=4)
    )
    assert collect_multiset(result) == reference_groups(rows, 4)


@pytest.mark.parametrize(
    "rows", [[*edge_case_documents(), (7, "A b"), (8, "a\tB "), (9, "É"), (6, "é")], []]
)
def test_groups_edge_case_documents(spark, as_if_large, rows):
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "row_key", "kept", "node"
    )
    assert collect_multiset(near_duplicate_groups(docs)) == reference_groups(rows, 5)


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = random_words(1, 200)
    unique_rows = [
        (1, text, "a"),
        (3, random_words(2, 50)),
        (4, None, "a"),
        (5, None, "a"),
        (None, "x", "a"),
    ]
    rows = [
        *unique_rows,
        unique_rows[1],
        (2, apply_random_edits(text, 1, 1), "b"),
        (None, text, "b"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows), "identity", "row_key")
    expected = with_clashing_columns(
        make_documents_df(spark, unique_rows), "identity", "row_key"
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns and collect_multiset(
        result
    ) == collect_multiset(expected)


def test_documents_table_groups_match_reference(spark, data_root):
    rows = queries.read_table(spark, f"{data_root}/sf0.001", "documents").collect()
    assert collect_multiset(
        queries.near_duplicates(spark, f"{data_root}/sf0.001")
    ) == reference_groups(rows, 4)


@pytest.fixture
def shuffles(monkeypatch):
    """Capture the column names and partitioning of each shuffle behind an intermediate table."""
    captured, original_write = [], Scratch.write

    def write_spy(scratch, df, *partition_by):
        # Exchange reuse is only known after the plan has executed.
        df.collect()
        execution = df._jdf.queryExecution()
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
        for node_id in re.findall(
            r" Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
        ):
            columns, partitioning = re.search(
                rf"\({node_id}\) Exchange\n(.*)\n(.*)", plan
            ).groups()
            captured.append((re.findall(r"(\w+)#", columns), partitioning))
        return original_write(scratch, df, *partition_by)

    monkeypatch.setattr(Scratch, "write", write_spy)
    return captured


def test_limits_shuffled_columns_without_broadcast_joins(
    spark, as_if_large, at, shuffles
):
    rows = [(n, apply_random_edits(random_words(n // 2, 200), n, 1)) for n in range(20)]
    make_documents_df(spark, rows).write.parquet(at("documents"))
    assert collect_multiset(
        near_duplicate_groups(spark.read.parquet(at("documents")))
    ) == reference_groups(rows, 5)

    # During row deduplication, the text is shuffled as the aggregate's ``first`` column.
    text_pattern = re.compile("text|^identity first")
    assert sum(bool(text_pattern.search(" ".join(names))) for names, _ in shuffles) == 3
    assert [names for names, partitioning in shuffles if "range" in partitioning] == [
        ["region", "path", "node"]
    ]


def test_filters_candidates_by_size_and_parity(spark):
    config = LshForestConfig()
    parity_at_limit = (1 << config.max_parity_distance) - 1
    sketches = spark.createDataFrame(
        [
            (0, 100, 0, 0),
            (1, 80, 0, 0),
            (2, 79, 0, 0),
            (3, 100, 0, parity_at_limit),
            (4, 100, -(2**63), parity_at_limit),
        ],
        "node BIGINT, n_shingles BIGINT, parity_0 BIGINT, parity_1 BIGINT",
    )
    candidates = spark.createDataFrame(
        [*((node, 0, 1) for node in range(5)), (1, 0, 3), (1, None, None)],
        "node BIGINT, other BIGINT, depth BIGINT",
    )
    filtered = filter_candidates(candidates, sketches, config)
    assert collect_multiset(filtered, "node", "other", "votes", "depth") == Counter(
        [(1, 0, 4, 1), (3, 0, 1, 1)]
    )


def test_dense_regions_are_searched_deeper():
    shared_prefix_lengths = np.array([0, 1, 0, 3, 2, 3, 1, 0, 9, 9])
    assert leaf_depths(shared_prefix_lengths, leaf_size=2).tolist() == [
        1,
        1,
        3,
        3,
        3,
        3,
        2,
        10,
        10,
        10,
    ]


def test_pairs_at_threshold_collide_at_expected_rate(spark):
    config = LshForestConfig(shingle_words=1)
    rows = enumerate(
        random_words(seed, size) for seed in range(500) for size in (80, 100)
    )
    sketches = make_documents_df(spark, rows).select(
        "doc_id", sketch("text", 1, config.trees)["signature"]
    )
    signatures = np.array([signature for _, signature in sorted(sketches.collect())])
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    probability = 0.8**4
    assert collisions.mean() == pytest.approx(config.trees * probability, rel=0.03)
    assert collisions.var() == pytest.approx(
        config.trees * probability * (1 - probability), rel=0.2
    )

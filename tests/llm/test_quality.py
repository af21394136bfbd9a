"""Tests for document statistics against reference SQL and boosted trees against held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm import boosted_trees, quality, queries
from tests.llm.support import (
    assert_matches_sql,
    collect_multiset,
    make_documents_df,
    make_df,
    edge_case_documents,
    random_words,
    with_clashing_columns,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def reference_predict(model, row):
    margin = 0
    for node in model.roots:
        while model.left[node] != node:
            goes_left = row[model.feature[node]] <= model.threshold[node]
            node = model.left[node] if goes_left else model.right[node]
        margin += model.value[node]
    return 1 / (1 + np.exp(-margin))


def test_predictions_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2000, 3))
    a, b, c = features.T
    labels = a + 2 * np.sin(4 * a) - b * (1 + c) + rng.normal(size=2000) > 0

    def probability_deltas(model, feature_index):
        grid = np.repeat(features[:50], 61, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-3, 3, 61), 50)
        return np.diff(model.probability(grid).reshape(50, 61))

    model = boosted_trees.fit(features, labels, [1, -1, 0])
    assert (
        probability_deltas(model, 0).min() >= -1e-12
        and probability_deltas(model, 1).max() <= 1e-12
    )
    assert (
        probability_deltas(boosted_trees.fit(features, labels, [0, 0, 0]), 0).min()
        < -0.1
    )
    assert ((model.probability(features) > 0.5) == labels).mean() > 0.7
    assert model.probability(features) == pytest.approx(
        [reference_predict(model, row) for row in features]
    )


def test_scores_and_filters_edge_case_documents_without_usable_labels(spark):
    eight_gram = random_words(1, 8)
    rows = [
        *edge_case_documents(),
        (50, f"{eight_gram} {random_words(2, 38)} {eight_gram}"),
        (51, f"{eight_gram} {random_words(2, 37)} {eight_gram}"),
        (52, "go " * 9),
        (53, eight_gram),
        (54, "a\n\n \n \na\na \na\r\na"),
        (55, random_words(3, 19)),
        (56, random_words(3, 20)),
        (57, "x" * 3_000_000),
    ]
    docs = make_documents_df(spark, rows)
    model = quality.train(
        docs, make_df(spark, [(None, 1), (50, None), (999, 0)], LABEL_SCHEMA)
    )
    scored_df = quality.score_documents(
        with_clashing_columns(docs, "kept", "n_words"), model
    )
    assert_matches_sql(
        scored_df,
        queries.reference_sql("document_statistics"),
        documents=docs.toArrow(),
    )
    assert scored_df.filter("kept = base_failed").count() == 0

    clashing_df = with_clashing_columns(docs, "kept")
    filtered_df = quality.filter_by_quality(clashing_df, model)
    assert filtered_df.columns == clashing_df.columns and set(
        collect_multiset(filtered_df, "kept")
    ) == {("extra",)}
    assert collect_multiset(filtered_df, "doc_id", "text") == collect_multiset(
        scored_df.filter("kept"), "doc_id", "text"
    )


def test_scoring_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert (
        quality.score_documents(
            docs, quality.train(docs, make_df(spark, [], LABEL_SCHEMA))
        ).collect()
        == []
    )


def test_predictions_match_held_out_labels(spark, data_root):
    docs = queries.read_table(spark, f"{data_root}/sf0.1", "documents")
    labels = queries.read_table(spark, f"{data_root}/sf0.1", "labels")
    model = quality.train(docs, labels.filter("doc_id % 2 = 0"), max_rows=1000)
    held_out_df = quality.score_documents(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    confusion_matrix = collect_multiset(
        held_out_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= max(19 * confusion_matrix[0, True], 50)


def test_document_quality_query_matches_reference_sql(spark, data_root):
    result = queries.document_quality(spark, f"{data_root}/sf0.001")
    sql = queries.reference_sql("document_statistics")
    assert_matches_sql(result, sql, documents=f"{data_root}/sf0.001/documents.parquet")

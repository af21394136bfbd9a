"""Scores document quality using two heuristic rules and boosted trees over text statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm import boosted_trees
from logloom.llm.boosted_trees import BoostingConfig, TreeEnsemble
from logloom.llm.frames import unwrap_rows, wrap_rows
from logloom.llm.text_blocks import TextBlock, map_blocks, struct_array
from logloom.llm.text_statistics import STATISTICS, text_statistics

# Heuristic rules: a document fails if it has fewer words or a higher percentage of repeated words.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Ratio features as (numerator, denominator, monotonic constraint). With -1, a higher ratio never
# raises the score, so documents worse than anything in the training data still score low.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echo_words", "n_words", -1),
    ("word_chars", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_STATISTIC_FIELDS = ", ".join(f"{name} BIGINT" for name in STATISTICS)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Fit boosted trees to the ``quality`` labels (0 or 1) of at most ``max_rows`` documents.

    Documents are sampled by a hash of ``doc_id``, and only their statistics are collected to the
    driver. Null or unmatched labels are ignored, and conflicting labels resolve to the minimum.
    With no labels, the model accepts every document.
    """
    sample_hash = F.xxhash64("doc_id")
    unique_labels = (
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    matched_labels = unique_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(sample_hash).limit(max_rows)
    stats = map_blocks(
        "text", lambda block: struct_array(**text_statistics(block)), _STATISTIC_FIELDS
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", *(stats[name].alias(name) for name in STATISTICS))
        .orderBy(sample_hash, *STATISTICS)
        .limit(max_rows)
        .toArrow()
    )
    features = _build_features({name: sample[name].to_numpy() for name in STATISTICS})
    monotonic_constraints = [constraint for *_, constraint in FEATURES]
    return boosted_trees.fit(
        features, sample["quality"].to_numpy() > 0, monotonic_constraints, config
    )


def score_documents(
    docs: DataFrame, model: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Add the ``STATISTICS`` columns for ``text``, plus ``quality_score``, ``base_failed`` and ``kept``.

    A document is kept if it passes the heuristic rules and scores at least ``min_score``. Rows are
    scored independently on their full text, without a shuffle. Null or empty text has zero words
    and fails. Existing columns with the same names are overwritten.
    """

    def score_block(block: TextBlock) -> pa.Array:
        stats = text_statistics(block)
        return struct_array(
            **stats, quality_score=model.probability(_build_features(stats))
        )

    metrics = map_blocks(
        "text", score_block, f"{_STATISTIC_FIELDS}, quality_score DOUBLE"
    )
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    fails_rules = (metrics["n_words"] < MIN_WORDS) | is_repetitive
    return docs.withColumns(
        {
            **{name: metrics[name] for name in (*STATISTICS, "quality_score")},
            "base_failed": fails_rules,
            "kept": ~fails_rules & (metrics["quality_score"] >= min_score),
        }
    )


def filter_by_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the rows kept by :func:`score_documents`, with their original columns unchanged."""
    return unwrap_rows(
        score_documents(wrap_rows(docs, text=F.col("text")), model, min_score).filter(
            "kept"
        )
    )


def _build_features(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = [
        stats[numerator] / np.maximum(stats[denominator], 1)
        for numerator, denominator, _ in FEATURES
    ]
    return np.stack(ratios, axis=1)

"""Mixes data sources to target weights using capped water-filling. Spark SQL only.

A word budget is allocated by weight. A source that would be repeated more than ``max_epochs`` times
is capped, and its excess is redistributed to the other sources until none exceeds its cap. Each
document is then emitted once per full epoch of its source, plus once more if it falls before the
cutoff in a seeded hash order. The cutoff is the point where the source reaches its target.

Cutoffs are located with hash histograms, so no source is ever fully sorted or held by one task.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.frames import unwrap_rows, wrap_rows
from logloom.llm.text_blocks import WORD_PATTERN
from logloom.operators.joins import lookup_join
from logloom.operators.ordered import with_group_offset
from logloom.workspace import SEQUENCE_COLUMN, Scratch, materialize

# Histograms of at most 1,024 buckets narrow each source's cutoff to about this many documents.
MAX_BOUNDARY_DOCUMENTS = 256
HISTOGRAM_BITS = 10

_SAMPLE_HASH_BITS = 62

# Greedily select boundary documents in hash order, then add one if that gets closer to the target.
_GREEDY_FILL_SQL = """aggregate(
    border,
    struct(need AS gap, cast(array() AS ARRAY<BIGINT>) AS draws),
    (taken, doc) -> if(
        doc.size <= taken.gap,
        struct(taken.gap - doc.size AS gap, array_append(taken.draws, doc.draw) AS draws),
        taken))"""
_SMALLEST_UNSELECTED_SQL = """array_min(transform(
    filter(border, doc -> NOT array_contains(filled.draws, doc.draw)),
    doc -> struct(doc.size AS size, doc.draw AS draw)))"""
_SELECTED_HASHES_SQL = "if(spare.size < 2 * filled.gap, array_append(filled.draws, spare.draw), filled.draws)"
_REPEAT_COUNT_SQL = (
    "epochs + if(shiftright(draw, shift) < cell OR array_contains(chosen, draw), 1, 0)"
)


@dataclass(frozen=True)
class MixConfig:
    """Mixing configuration. ``weigh`` adds a ``weight`` column to a per-``source`` DataFrame.

    Sources with a null or non-positive weight are excluded. The budget is ``share`` times the total
    word count. If it exceeds what the caps allow, every weighted source is sampled at its cap.
    """

    weigh: Callable[[DataFrame], DataFrame]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def cyclic_weights(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        sorted_sources = sources.orderBy(F.asc_nulls_last("source"))
        numbered = Scratch(sources.sparkSession).keep_numbered(sorted_sources)
        indexed = with_group_offset(numbered, "place", [], [SEQUENCE_COLUMN])
        weight = F.lit([float(weight) for weight in weights])[
            F.col("place") % len(weights)
        ]
        return indexed.select(*sources.columns, weight.alias("weight"))

    return add_weights


def weights_from_table(weights: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Look up weights in a table of ``source`` and ``weight``, summing duplicate sources."""
    source_weights = weights.groupBy(F.col("source").alias("listed")).agg(
        F.sum("weight").alias("weight")
    )
    join_condition = F.col("source").eqNullSafe(F.col("listed"))
    return lambda sources: sources.join(source_weights, join_condition, "left").drop(
        "listed"
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample rows with ``doc_id``, ``source`` and ``text`` to match the configured mix.

    All columns pass through. The result depends only on the rows and the config, not on row order
    or partitioning. A null source is treated as its own source, null text has zero words, and
    sources with no words are excluded. Rows with the same id and text get the same repeat count.
    Empty input returns an empty result.
    """
    with Scratch(docs.sparkSession) as scratch:
        plan = _build_sampling_plan(
            scratch.keep(_measure_documents(docs, config)), config, scratch
        )
    with_repeats = _with_repeat_counts(
        wrap_rows(docs, key=_source_key(), draw=_sample_hash(config)), plan
    )
    return unwrap_rows(
        with_repeats.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))
        )
    )


def explain_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report how :func:`mix` samples each row. Sizes are word counts.

    Columns: ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (words the
    row contributes), ``source`` and ``repeats``.
    """
    doc_stats = materialize(_measure_documents(docs, config))
    with Scratch(docs.sparkSession) as scratch:
        plan = _build_sampling_plan(doc_stats, config, scratch)
    return _with_repeat_counts(doc_stats, plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "key.source AS source",
        "repeats",
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``source_size`` and ``weight``."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size").cast("double") * max_epochs
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= level * weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").alias("source"))


def _sample_hash(config: MixConfig) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )


def _measure_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    return docs.select(
        "doc_id",
        _source_key().alias("key"),
        word_count.alias("size"),
        _sample_hash(config).alias("draw"),
    )


def _with_repeat_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    joined = lookup_join(df, plan, ["key"], "inner", ["draw"])
    return joined.withColumn("repeats", F.expr(_REPEAT_COUNT_SQL))


def _build_sampling_plan(
    doc_stats: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Return each source's full ``epochs``, boundary bucket (``cell``) and ``chosen`` hashes in it."""
    sources = scratch.keep(
        doc_stats.groupBy("key.source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
    )
    total_words, max_documents = sources.agg(
        F.sum("source_size"), F.max("documents")
    ).first()
    weighted = scratch.keep(config.weigh(sources))
    targets = water_fill(
        weighted, config.share * (total_words or 0), config.max_epochs
    ).withColumns(
        {
            "key": _source_key(),
            "epochs": F.expr("int(target / greatest(source_size, 1))"),
        }
    )

    boundaries = targets.selectExpr(
        "key",
        "documents",
        "bigint(round(target)) - epochs * source_size AS need",
        f"{_SAMPLE_HASH_BITS} AS shift",
        "0L AS cell",
    ).filter("need > 0")
    excess_bits = math.log2((max_documents or 1) / MAX_BOUNDARY_DOCUMENTS)
    for _ in range(math.ceil(excess_bits / HISTOGRAM_BITS)):
        boundaries = scratch.keep(
            _refine_boundary_buckets(_filter_to_boundary_buckets(doc_stats, boundaries))
        )

    selected_hashes = (
        _filter_to_boundary_buckets(doc_stats, boundaries)
        .groupBy("key", "shift", "cell", "need", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("key", "shift", "cell", "need")
        .agg(F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("border"))
        .withColumn("filled", F.expr(_GREEDY_FILL_SQL))
        .withColumn("spare", F.expr(_SMALLEST_UNSELECTED_SQL))
        .selectExpr("key", "shift", "cell", f"{_SELECTED_HASHES_SQL} AS chosen")
    )
    full_epochs = targets.select("key", "source_size", "target", "epochs")
    return materialize(full_epochs.join(selected_hashes, "key", "left"))


def _filter_to_boundary_buckets(
    doc_stats: DataFrame, boundaries: DataFrame
) -> DataFrame:
    joined = lookup_join(doc_stats, boundaries, ["key"], "inner", ["draw"])
    return joined.filter("shiftright(draw, shift) = cell")


def _refine_boundary_buckets(boundary_docs: DataFrame) -> DataFrame:
    """Split each boundary bucket and keep the sub-bucket in which the word target is reached."""
    excess_bits = f"greatest(ceil(log2(documents / {MAX_BOUNDARY_DOCUMENTS})), 0)"
    split_bits = f"least({excess_bits}, {HISTOGRAM_BITS}, shift)"
    cumulative_window = Window.partitionBy("key").orderBy("cell")
    return (
        boundary_docs.withColumn("shift", F.expr(f"int(shift - {split_bits})"))
        .groupBy("key", "shift", "need", F.expr("shiftright(draw, shift) AS cell"))
        .agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
        .withColumn(
            "need",
            F.col("need") + F.col("size") - F.sum("size").over(cumulative_window),
        )
        .filter("need > 0 AND need <= size")
        .drop("size")
    )

"""Per-key counts and count changelogs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import anagram_key
from logloom.operators.ordered import block_number, last_per_key, with_group_offset
from logloom.schemas import POSITION_COLUMNS
from logloom.session import get_shuffle_partitions

# Chunk size that limits how many count updates of one key a single task generates.
UPDATES_PER_PIECE = 50_000

_STEP_KINDS = ("single_steps", "jumps", "repeats", "fallbacks")


def count_by_key(df: DataFrame) -> DataFrame:
    """Counts records per non-null ``key_text`` as ``total``. Streaming state never expires."""
    return (
        df.filter("key_text IS NOT NULL")
        .groupBy("key_text")
        .agg(F.count("*").alias("total"))
    )


def count_changelog(
    df: DataFrame, order_cols: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Adds ``running_count``, the cumulative count per key including the current record."""
    indexed = with_group_offset(
        df.filter("key_text IS NOT NULL"), "running_count", ["key_text"], order_cols
    )
    return indexed.withColumn("running_count", F.col("running_count") + 1)


def explode_count_runs(runs: DataFrame, total_updates: int) -> DataFrame:
    """Explodes runs of count updates into one record per update.

    A run covers the last ``updates`` counts up to a key's ``total``, starting at ``offset_no``.
    Long runs are split into chunks and exploded in parallel. The partition count is derived from
    ``total_updates``, because adaptive execution would size it from the small, unexploded input.
    """
    num_partitions = min(
        total_updates // UPDATES_PER_PIECE + 1,
        get_shuffle_partitions(runs.sparkSession),
    )
    chunk_starts = F.expr(f"explode(sequence(0L, updates - 1, {UPDATES_PER_PIECE}L))")
    chunks = runs.withColumn("_first", chunk_starts).repartition(
        num_partitions, "key_text", "_first"
    )
    update_indices = (
        f"sequence(_first, least(_first + {UPDATES_PER_PIECE}, updates) - 1)"
    )
    return chunks.withColumn("_step", F.expr(f"explode({update_indices})")).selectExpr(
        "partition_no",
        "offset_no + _step AS offset_no",
        "key_text",
        "total - updates + _step + 1 AS count_value",
    )


def restore_counts(changelog: DataFrame) -> DataFrame:
    """Returns each key's latest valid count in a decoded changelog, unless a tombstone follows it."""
    valid = changelog.filter("key_text IS NOT NULL AND verdict != 'bad_size'")
    latest = last_per_key(
        valid.select("key_text", "count_value", *POSITION_COLUMNS),
        ["key_text"],
        POSITION_COLUMNS,
    )
    return latest.filter("count_value IS NOT NULL")


def audit_changelog(changelog: DataFrame) -> DataFrame:
    """Counts each key's single increments, larger jumps, repeats and decreases, in log order.

    Updates are first compared within offset blocks. Transitions between blocks are then derived
    from each block's first and last counts, so a hot key is never sorted in a single task.
    """
    block_keys = ["key_text", "partition_no", "_block"]
    previous_count = F.lag("count_value").over(
        Window.partitionBy(*block_keys).orderBy("offset_no")
    )
    block_stats = (
        changelog.filter("key_text IS NOT NULL AND verdict = 'ok'")
        .withColumn("_block", block_number("offset_no"))
        .withColumn("_previous", previous_count)
        .withColumn("_step", _step_kind("_previous", "count_value"))
        .groupBy(*block_keys)
        .agg(
            F.count("*").alias("updates"),
            *(F.count_if(F.col("_step") == kind).alias(kind) for kind in _STEP_KINDS),
            F.max("count_value").alias("highest_count"),
            F.min_by("count_value", "offset_no").alias("_first"),
            F.max_by("count_value", "offset_no").alias("_last"),
        )
    )
    key_window = Window.partitionBy("key_text").orderBy("partition_no", "_block")
    return (
        block_stats.withColumn("_previous", F.lag("_last").over(key_window))
        .withColumn("_step", _step_kind("_previous", "_first"))
        .groupBy("key_text")
        .agg(
            F.sum("updates").alias("updates"),
            *(
                F.expr(f"sum({kind}) + count_if(_step = '{kind}') AS {kind}")
                for kind in _STEP_KINDS
            ),
            F.max("highest_count").alias("highest_count"),
        )
    )


def anagram_classes(df: DataFrame) -> DataFrame:
    """Returns anagram classes with multiple spellings, and the most frequent spelling of each.

    Spellings are aggregated first, so letters are sorted once per spelling rather than per record.
    """
    spelling_counts = df.filter("value_text IS NOT NULL").groupBy("value_text").count()
    return (
        spelling_counts.groupBy(anagram_key("value_text").alias("anagram_key"))
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("spellings"),
            F.expr("min(struct(-count AS rank, value_text)) AS top"),
        )
        .filter("spellings > 1")
        .selectExpr(
            "anagram_key",
            "records",
            "spellings",
            "top.value_text AS top_spelling",
            "-top.rank AS top_records",
        )
    )


def top_names(people: DataFrame, limit: int = 100) -> DataFrame:
    """Ranks the most frequent names, with their counts of distinct ids and last names."""
    sort_order = [F.desc("records"), F.asc("person_name")]
    top_counts = (
        people.groupBy("person_name")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("person_id").alias("people"),
            F.count_distinct("lastname").alias("lastnames"),
        )
        .orderBy(*sort_order)
        .limit(limit)
    )
    return top_counts.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def _step_kind(previous_col: str, current_col: str) -> Column:
    return F.expr(f"""CASE
        WHEN try_subtract({current_col}, {previous_col}) = 1 THEN 'single_steps'
        WHEN {current_col} > {previous_col} THEN 'jumps'
        WHEN {current_col} = {previous_col} THEN 'repeats'
        WHEN {current_col} < {previous_col} THEN 'fallbacks' END""")

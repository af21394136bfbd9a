"""Builds version histories (SCD Type 2) from a changelog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.avro_logs import DECODABLE, TOMBSTONE
from logloom.operators.ordered import block_number
from logloom.operators.records import KEY_MATCHES_ID
from logloom.schemas import POSITION_COLUMNS
from logloom.workspace import Scratch

_BLOCK_KEYS = ["person_id", "partition_no", "block_no"]
_VERSION_COLUMNS = (
    "person_id",
    "version_no",
    "names.*",
    "records",
    "valid_from",
    "valid_to",
    "is_current",
)


def person_history(people: DataFrame, scratch: Scratch) -> DataFrame:
    """Returns one row per version of each id in a decoded person log.

    In log order, a record whose key matches its id opens a version unless the names are unchanged.
    The next change or tombstone closes it. Validity timestamps are copied from those two records.

    Consecutive duplicates are collapsed into runs within offset blocks. Only a block's first and
    last runs can cross a block boundary, so only those are shuffled to a single task, even for a
    hot key. The result reads from ``scratch``.
    """
    runs = scratch.keep(_runs_within_blocks(people))
    boundary_runs = _merge_runs_across_blocks(runs.filter("is_first OR is_last"))

    boundary_versions = (
        boundary_runs.filter("names IS NOT NULL")
        .groupBy("person_id", "version_no", "names")
        .agg(
            F.sum("records").alias("records"),
            F.min_by("valid_from", "run_no").alias("valid_from"),
            F.max_by("valid_to", "run_no").alias("valid_to"),
            F.bool_or("is_current").alias("is_current"),
        )
    )
    block_starts = boundary_runs.filter("inner_versions > 0").select(
        *_BLOCK_KEYS, "version_no"
    )
    inner_versions = (
        runs.filter("NOT is_first AND NOT is_last AND names IS NOT NULL")
        .join(block_starts, _BLOCK_KEYS)
        .withColumns(
            {"version_no": F.expr("version_no + inner_no"), "is_current": F.lit(False)}
        )
    )
    return boundary_versions.select(*_VERSION_COLUMNS).unionByName(
        inner_versions.select(*_VERSION_COLUMNS)
    )


def _runs_within_blocks(people: DataFrame) -> DataFrame:
    """Returns one row per run of equal ``names`` in each block. Tombstone runs have null names."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("offset_no")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_inner_version = F.expr("NOT is_first AND NOT is_last AND names IS NOT NULL")
    return (
        people.filter(f"{KEY_MATCHES_ID} OR ({TOMBSTONE} AND key_text IS NOT NULL)")
        .select(
            F.col("key_text").alias("person_id"),
            *POSITION_COLUMNS,
            block_number("offset_no").alias("block_no"),
            F.col("created_at").alias("valid_from"),
            F.expr(f"if({DECODABLE}, struct(person_name, lastname), NULL) AS names"),
        )
        .withColumns(
            {
                "place": F.row_number().over(block_window),
                "events": F.count("*").over(full_window),
                "names_before": F.lag("names").over(block_window),
            }
        )
        .filter("place = 1 OR NOT names <=> names_before")
        .withColumns(
            {
                "next_place": F.lead("place").over(block_window),
                "valid_to": F.lead("valid_from").over(block_window),
            }
        )
        .withColumns(
            {
                "records": F.expr("coalesce(next_place, events + 1) - place"),
                "is_first": F.expr("place = 1"),
                "is_last": F.expr("next_place IS NULL"),
            }
        )
        .withColumns(
            {
                "inner_no": F.count_if(is_inner_version).over(running_window),
                "inner_versions": F.count_if(is_inner_version).over(full_window)
                * F.expr("int(is_first)"),
            }
        )
        .drop("place", "events", "names_before", "next_place")
    )


def _merge_runs_across_blocks(boundary_runs: DataFrame) -> DataFrame:
    """Assigns version numbers to boundary runs. Adjacent runs with equal names share a version."""
    person_window = Window.partitionBy("person_id").orderBy(*POSITION_COLUMNS)
    running_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_new_version = "names IS NOT NULL AND NOT (is_first AND names <=> names_before)"
    version_count = F.sum(F.expr(f"int({is_new_version}) + inner_versions")).over(
        running_window
    )
    return boundary_runs.withColumns(
        {
            "run_no": F.row_number().over(person_window),
            "names_before": F.lag("names").over(person_window),
            "next_from": F.lead("valid_from").over(person_window),
            "is_current": F.lead("offset_no").over(person_window).isNull(),
        }
    ).withColumns(
        {
            "version_no": version_count - F.col("inner_versions"),
            "valid_to": F.expr("if(is_last, next_from, valid_to)"),
        }
    )

"""Emits each key at most once per TTL (``wait``), without processing its records sequentially.

A prefix scan in log order computes ``latest``, the maximum timestamp among the key's preceding
records. A record at or before ``latest`` is always dropped, and one at least a full TTL later is
always emitted (``certain``). Only the candidates in between depend on which earlier records were
emitted.

A candidate succeeds an emitted record if that record's TTL expires after the candidate's ``latest``
and no later than its timestamp. This depends only on the emitted record's timestamp, so successor
links are computed for all timestamps at once. The remaining output is found by following these
links from the ``certain`` records.

Chains are traversed by pointer doubling, so a chain of n records takes log2(n) iterations. Any gap
of a full TTL ends a chain. The traversal uses only keys, timestamps and log positions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import to_micros
from logloom.operators.joins import lookup_join
from logloom.operators.ordered import balanced_block_number, with_preceding_aggregate
from logloom.schemas import POSITION_COLUMNS
from logloom.workspace import Scratch

_KEY_TIME_COLUMNS = ["key_text", "time"]


def dedup_with_expiry(
    records: DataFrame,
    wait: timedelta,
    scratch: Scratch,
    last_passed: DataFrame | None = None,
) -> DataFrame:
    """Returns records whose ``created_at`` is at least ``wait`` after their key's last emitted one.

    Records are evaluated in log order and need a non-null ``key_text`` and ``created_at``; a key's
    first record is emitted. ``last_passed`` holds those two columns for each key's last emission
    before this input, and is read once. ``records`` should be a stored table: its offsets are
    sampled and its keys and timestamps scanned twice before full rows are read. The result reads
    from ``scratch``.
    """
    if wait <= timedelta(0):
        raise ValueError("the wait must be positive")
    valid = records.filter("key_text IS NOT NULL AND created_at IS NOT NULL")
    # A previously emitted record has a null position, so it sorts first and starts its key's chain.
    combined = (
        valid
        if last_passed is None
        else valid.unionByName(scratch.keep(last_passed), True)
    )
    blocks = balanced_block_number(records, "offset_no")
    newer_records = scratch.keep(
        _filter_newer_records(combined, to_micros(wait), blocks), "certain"
    )

    emitted = newer_records.filter("certain").select("key_text", "record")
    links = scratch.keep(
        _build_successor_links(newer_records.filter("NOT certain"), to_micros(wait))
    )
    frontier = emitted.select("key_text", "record.time")
    while not (successors := scratch.keep(_follow(frontier, links))).isEmpty():
        emitted = emitted.unionByName(successors.drop("time"))
        # A record with no successor at this distance has none at a greater distance either.
        frontier = successors.selectExpr(
            "key_text", "explode(array(time, record.time)) AS time"
        )
        midpoints = links.select("key_text", "origin", "record.time")
        links = scratch.keep(_follow(midpoints, links, "origin").drop("time"))
    deduped = valid.join(
        emitted.select("key_text", "record.*"),
        ["key_text", *POSITION_COLUMNS],
        "left_semi",
    )
    return deduped.select(*records.columns)


def _filter_newer_records(records: DataFrame, wait: int, blocks: Column) -> DataFrame:
    """Keeps records newer than their key's ``latest``, flagging gaps of a full TTL as ``certain``."""
    event_time = F.unix_micros("created_at").alias("time")
    events = records.select(
        "key_text",
        *POSITION_COLUMNS,
        F.struct(*POSITION_COLUMNS, event_time).alias("record"),
    )
    order_cols = ["partition_no", "record"]
    return (
        with_preceding_aggregate(
            events,
            "latest",
            F.max,
            F.col("record.time"),
            ["key_text"],
            order_cols,
            blocks,
        )
        .filter("latest IS NULL OR record.time > latest")
        .select("key_text", "record", "latest")
        .withColumn(
            "certain", F.expr(f"latest IS NULL OR record.time >= latest + {wait}")
        )
    )


def _build_successor_links(candidates: DataFrame, wait: int) -> DataFrame:
    """Maps each key and ``origin`` timestamp to the candidate ``record`` to emit next, if any."""
    events_expr = f"""stack(2,
        -record.time, struct(record, latest), NULL,
        -latest - {wait}, NULL, latest) AS (countdown, arrival, origin)"""
    # Arrivals have a null origin, so one that coincides with a TTL expiry sorts before the expiry.
    sort_key = F.struct("countdown", "origin")
    timeline = candidates.selectExpr("key_text", events_expr).withColumn(
        "mark", sort_key
    )
    blocks = balanced_block_number(timeline, "countdown")
    return (
        with_preceding_aggregate(
            timeline, "next", F.min, F.col("arrival"), ["key_text"], ["mark"], blocks
        )
        .filter(f"next.latest < mark.origin + {wait}")
        .select("key_text", "mark.origin", "next.record")
    )


def _follow(
    rows: DataFrame, links: DataFrame, told_apart_by: str | None = None
) -> DataFrame:
    """Joins each row to the successor ``record`` for its key and ``time``, dropping unmatched rows.

    If rows can share a key and time, ``told_apart_by`` must name a distinguishing column to salt on.
    """
    successors = links.withColumnRenamed("origin", "time")
    if told_apart_by is None:
        return rows.join(successors, _KEY_TIME_COLUMNS)
    return lookup_join(rows, successors, _KEY_TIME_COLUMNS, "inner", [told_apart_by])

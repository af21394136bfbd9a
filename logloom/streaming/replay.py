"""Replays a log to consumer groups from their committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.joins import lookup_join
from logloom.operators.offsets import OFFSET_KEY_COLUMNS, committed_offsets
from logloom.schemas import LOG_SCHEMA, POSITION_COLUMNS
from logloom.sinks.tables import AppendTable, KeyedTable
from logloom.sources.logs import Log
from logloom.streaming.in_order import start_ordered_stream
from logloom.workspace import Scratch


def deliveries_table(path: str) -> AppendTable:
    """Return the table of raw records delivered to each consumer group."""
    return AppendTable(f"{path}/records", f"group_name STRING, {LOG_SCHEMA}")


def group_progress_table(path: str) -> KeyedTable:
    """Return the table of the next offset to deliver per consumer group and partition."""
    schema = "group_name STRING, topic STRING, partition_no BIGINT, next_offset BIGINT"
    return KeyedTable(f"{path}/progress", schema, tuple(OFFSET_KEY_COLUMNS))


def replay_log(
    spark: SparkSession,
    source: Log,
    commits: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deliver to each group in ``commits`` its topic's records from its latest committed offset.

    A group with no committed offset receives the whole partition. One pass over the log serves all
    groups. Per-group progress is stored with the table, so a run with a new checkpoint serves a new
    group from its starting offset without redelivering records to existing groups.
    """
    progress = group_progress_table(table)
    # Records are never redelivered within a checkpoint, so only progress that predates it matters.
    initial_progress = AppendTable(f"{checkpoint}/inherited", progress.schema)
    initial_progress.create(progress.read(spark), "first_start")

    def write_batch(records: DataFrame, token: str) -> None:
        last_offsets = records.groupBy("topic", "partition_no").agg(
            F.max("offset_no").alias("last_offset")
        )
        group_offsets = (
            committed_offsets(commits, last_offsets)
            .join(initial_progress.read(spark), OFFSET_KEY_COLUMNS, "left")
            .selectExpr(
                *OFFSET_KEY_COLUMNS,
                "last_offset",
                "coalesce(next_offset, saved_offset) AS due",
            )
        )
        with Scratch(spark) as scratch:
            group_offsets = scratch.keep(group_offsets)
            candidates = lookup_join(
                records,
                group_offsets,
                ["topic", "partition_no"],
                "inner",
                POSITION_COLUMNS,
            )
            deliveries_table(table).append(
                candidates.filter("due IS NULL OR offset_no >= due"), token
            )
            next_offsets = group_offsets.selectExpr(
                *OFFSET_KEY_COLUMNS, "greatest(due, last_offset + 1) AS next_offset"
            )
            progress.merge(next_offsets, token)

    return start_ordered_stream(
        spark, source, write_batch, f"{checkpoint}/progress", interval
    )

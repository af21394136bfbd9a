"""Offset reports: consumer positions, gaps, late records and replay points.

These use the blocks from ``operators.ordered`` to avoid sorting a whole partition in one task.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import to_micros, utc_day
from logloom.operators.ordered import block_number, with_preceding_aggregate
from logloom.schemas import POSITION_COLUMNS
from logloom.workspace import materialize

OFFSET_KEY_COLUMNS = ["group_name", "topic", "partition_no"]


def committed_offsets(commits: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return each consumer group's ``saved_offset`` for every given partition of its topics.

    Uses the latest commit, even after a rewind. The offset is null if it is expired or missing.
    """
    latest_commits = commits.groupBy(*OFFSET_KEY_COLUMNS).agg(
        F.max_by("next_offset", "commit_id").alias("saved_offset")
    )
    subscriptions = commits.select("group_name", "topic").distinct()
    return subscriptions.join(partitions, "topic").join(
        latest_commits, OFFSET_KEY_COLUMNS, "left"
    )


def consumer_lag(logs_df: DataFrame, commits: DataFrame) -> DataFrame:
    """Count unread records per consumer group and partition, excluding offset gaps."""
    partition_cols = ["topic", "partition_no"]
    block_stats = materialize(_summarize_blocks(logs_df, partition_cols))
    end_offsets = block_stats.groupBy(*partition_cols).agg(
        (F.max("last_offset") + 1).alias("end_offset")
    )
    cursors = committed_offsets(commits, end_offsets).withColumn(
        "from_offset", F.col("saved_offset")
    )
    return _with_tail_stats(cursors, logs_df, block_stats, partition_cols).selectExpr(
        *OFFSET_KEY_COLUMNS,
        "saved_offset",
        "end_offset",
        "records AS unread_records",
        "oldest_at AS oldest_unread_at",
    )


def daily_replay_offsets(log_df: DataFrame) -> DataFrame:
    """Return, per partition and day, the offset that replays all records created since that day."""
    first_offsets = materialize(
        log_df.groupBy("partition_no", utc_day("created_at").alias("replay_day")).agg(
            F.min("offset_no").alias("start_offset")
        )
    )
    # The collected set is bounded by the number of calendar days.
    days = first_offsets.agg(F.collect_set("replay_day")).scalar()
    partition_days = (
        first_offsets.select("partition_no").distinct().withColumn("days", days)
    )
    partition_days = partition_days.select(
        "partition_no", F.explode("days").alias("replay_day")
    )

    day_desc_window = Window.partitionBy("partition_no").orderBy(F.desc("replay_day"))
    start_offsets = partition_days.join(
        first_offsets, ["partition_no", "replay_day"], "left"
    ).select(
        "partition_no",
        "replay_day",
        F.min("start_offset").over(day_desc_window).alias("from_offset"),
    )
    block_stats = _summarize_blocks(log_df, ["partition_no"])
    return _with_tail_stats(
        start_offsets, log_df, block_stats, ["partition_no"]
    ).selectExpr(
        "partition_no",
        "replay_day",
        "from_offset AS start_offset",
        "if(from_offset IS NULL, 0, records) AS records_to_replay",
    )


def offset_gaps(
    logs_df: DataFrame, partition_cols: Sequence[str] = ("partition_no",)
) -> DataFrame:
    """Find ranges of missing offsets between consecutive records in each partition.

    Offsets are shuffled as 64-bit bitmaps, and only the boundaries of contiguous runs are sorted.
    """
    bitmaps = logs_df.groupBy(
        *partition_cols, F.shiftright("offset_no", 6).alias("word_no")
    ).agg(F.expr("bit_or(shiftleft(1L, int(offset_no & 63))) AS bits"))
    run_boundaries = (
        bitmaps.selectExpr(
            *partition_cols,
            "word_no",
            "bits & ~shiftleft(bits, 1) AS firsts",
            "bits & ~shiftrightunsigned(bits, 1) AS lasts",
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(firsts | lasts, bit) = 1")
        .selectExpr(
            *partition_cols,
            "word_no * 64 + bit AS offset_no",
            "getbit(firsts, bit) = 1 AS opens",
        )
    )
    return (
        with_preceding_aggregate(
            run_boundaries,
            "below",
            F.max,
            F.col("offset_no"),
            partition_cols,
            ["offset_no"],
        )
        .filter("opens AND below + 1 < offset_no")
        .selectExpr(
            *partition_cols,
            "below + 1 AS first_missing",
            "offset_no - 1 AS last_missing",
            "offset_no - below - 1 AS missing_offsets",
        )
    )


def late_records(
    log_df: DataFrame, allowed_lateness: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return records more than ``allowed_lateness`` behind the partition's max prior event time."""
    timestamped_df = log_df.filter("created_at IS NOT NULL").select(
        *POSITION_COLUMNS, "created_at"
    )
    max_time_df = with_preceding_aggregate(
        timestamped_df,
        "partition_clock",
        F.max,
        F.col("created_at"),
        ["partition_no"],
        ["offset_no"],
    )
    lateness = F.unix_micros("partition_clock") - F.unix_micros("created_at")
    return max_time_df.withColumn("late_micros", lateness).filter(
        F.col("late_micros") > to_micros(allowed_lateness)
    )


def _summarize_blocks(log_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    return log_df.groupBy(
        *partition_cols, block_number("offset_no").alias("block_no")
    ).agg(
        F.count("*").alias("records"),
        F.max("offset_no").alias("last_offset"),
        F.min("created_at").alias("oldest_at"),
    )


def _with_tail_stats(
    cursors: DataFrame,
    log_df: DataFrame,
    block_stats: DataFrame,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Add the ``records`` count and ``oldest_at`` time from each cursor's ``from_offset`` onward.

    A null offset covers the whole partition. Later blocks use their summaries, while records in a
    cursor's own block are sorted together with the cursors, avoiding a cursor-to-record range join.
    """
    cursor_cols = cursors.columns
    cursors = materialize(cursors.withColumn("block_no", block_number("from_offset")))
    block_key = [*partition_cols, "block_no"]
    records = log_df.select(
        *partition_cols,
        block_number("offset_no").alias("block_no"),
        F.expr("offset_no + 1 AS from_offset"),
        F.expr("1L AS records"),
        F.expr("created_at AS oldest_at"),
    ).join(cursors, block_key, "left_semi")

    def aggregate_after_cursors(
        counts_df: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        desc_window = (
            Window.partitionBy(*group_cols)
            .orderBy(F.desc_nulls_last(order_col), F.asc_nulls_first("records"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        running_totals = cursors.unionByName(
            counts_df, allowMissingColumns=True
        ).select(
            *cursor_cols,
            F.col("records").isNull().alias("is_mark"),
            F.sum("records").over(desc_window).alias("records"),
            F.min("oldest_at").over(desc_window).alias("oldest_at"),
        )
        return running_totals.filter("is_mark").drop("is_mark")

    return (
        aggregate_after_cursors(block_stats, partition_cols, "block_no")
        .unionByName(aggregate_after_cursors(records, block_key, "from_offset"))
        .groupBy(*cursor_cols)
        .agg(
            F.expr("coalesce(sum(records), 0) AS records"),
            F.min("oldest_at").alias("oldest_at"),
        )
    )

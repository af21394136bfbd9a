"""Time-based log retention that preserves records a consumer group has yet to read."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import DAY, to_micros
from logloom.operators.joins import lookup_join
from logloom.operators.offsets import committed_offsets
from logloom.schemas import POSITION_COLUMNS
from logloom.sinks.tables import AppendTable
from logloom.sources.logs import Log
from logloom.workspace import Scratch


def trim_report_table(path: str) -> AppendTable:
    """Return the table of each partition's new start offset and retained and removed totals."""
    return AppendTable(
        path,
        "partition_no BIGINT, start_offset BIGINT, kept_records BIGINT, removed_records BIGINT, "
        "removed_bytes BIGINT",
    )


def trim_log(
    spark: SparkSession,
    source: Log,
    commits: DataFrame,
    sink: Log,
    report: str,
    keep_for: timedelta = 7 * DAY,
    token: str | None = None,
) -> None:
    """Copy each partition as is from its first required record, leaving the source unmodified.

    A record is required if it was created within ``keep_for`` of the log's latest record, or if a
    consumer group with ``commits`` for its topic has not committed past it or has no committed
    offset for its partition.
    """
    log_df = source.read(spark)
    with Scratch(spark) as scratch:
        start_offsets_df = scratch.keep(
            _start_offsets(log_df, commits, keep_for, scratch)
        )
        joined_df = lookup_join(
            log_df, start_offsets_df, ["partition_no"], "inner", POSITION_COLUMNS
        )
        sink.append(joined_df.filter("offset_no >= start_offset"), token)
        is_removed = "offset_no < start_offset"
        report_df = joined_df.groupBy("partition_no", "start_offset").agg(
            F.expr(f"count_if(NOT {is_removed}) AS kept_records"),
            F.expr(f"count_if({is_removed}) AS removed_records"),
            F.expr(
                f"sum(if({is_removed}, coalesce(octet_length(rec_value), 0), 0)) AS removed_bytes"
            ),
        )
        trim_report_table(report).append(report_df, token)


def _start_offsets(
    log_df: DataFrame, commits: DataFrame, keep_for: timedelta, scratch: Scratch
) -> DataFrame:
    partition_columns = ["topic", "partition_no"]
    bounds_df = scratch.keep(
        log_df.groupBy(*partition_columns).agg(
            F.min("offset_no").alias("first_offset"),
            F.max("created_at").alias("newest"),
        )
    )
    cutoff = bounds_df.agg(
        F.unix_micros(F.max("newest")) - to_micros(keep_for)
    ).scalar()
    unread_offsets_df = scratch.keep(
        committed_offsets(commits, bounds_df)
        .groupBy(*partition_columns)
        .agg(F.expr("min(coalesce(saved_offset, first_offset)) AS unread_from"))
    )
    is_required = (F.unix_micros("created_at") >= cutoff) | F.expr(
        "offset_no >= unread_from"
    )
    start_offset = F.coalesce(
        F.expr("min(if(needed, offset_no, NULL))"), F.max("offset_no") + 1
    )
    return (
        lookup_join(
            log_df, unread_offsets_df, partition_columns, "left", POSITION_COLUMNS
        )
        .withColumn("needed", is_required)
        .groupBy("partition_no")
        .agg(start_offset.alias("start_offset"))
    )

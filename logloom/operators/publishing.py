"""Assign partitions and offsets to new log records, as a producer and broker would."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.binary import key_partition
from logloom.functions.text import as_text
from logloom.operators.ordered import with_group_offset
from logloom.schemas import POSITION_COLUMNS
from logloom.sources.logs import Log
from logloom.workspace import SEQUENCE_COLUMN, Scratch


def with_partition(records: DataFrame, log: Log) -> DataFrame:
    """Add ``partition_no`` by hashing ``key_text``, or round-robin for records with a null key.

    Materialize the result before use: the hash is expensive and round-robin is task-dependent.
    """
    hash_partition = F.when(
        F.col("key_text").isNotNull(), key_partition("key_text", log.partitions)
    )
    round_robin = F.monotonically_increasing_id() % log.partitions
    return records.withColumn("partition_no", hash_partition.otherwise(round_robin))


def assign_offsets(
    records: DataFrame,
    log: Log,
    order_cols: Sequence[str],
    size: Column | None = None,
    blocks: Column | None = None,
) -> DataFrame:
    """Add ``offset_no``, continuing from the end offset of each record's ``partition_no``.

    Offsets are contiguous and follow ``order_cols`` (see ``operators.ordered``). With ``size``, a
    row represents that many records and gets their first offset. If the ``created_at`` column is
    missing, it is set to the write time.
    """
    offsets_df = with_group_offset(
        records, "offset_no", ["partition_no"], order_cols, size, blocks
    )
    if "created_at" not in records.columns:
        offsets_df = offsets_df.withColumn("created_at", F.current_timestamp())
    # Safe to broadcast: one row per log partition.
    end_offsets = log.end_offsets(records.sparkSession).filter(
        F.col("partition_no") < log.partitions
    )
    return (
        offsets_df.join(F.broadcast(end_offsets), "partition_no", "left")
        .withColumn("offset_no", F.expr("offset_no + coalesce(end_offset, 0)"))
        .drop("end_offset")
    )


def publish_records(
    records: DataFrame,
    log: Log,
    order_cols: Sequence[str] | None = None,
    token: str | None = None,
) -> None:
    """Append encoded records at new offsets. A failed write raises and appends nothing.

    Without ``order_cols``, an arbitrary order is persisted so that task retries are deterministic.
    """
    with Scratch(records.sparkSession) as scratch:
        staged_df = scratch.keep_numbered(with_partition(records, log).drop("key_text"))
        log.append(
            assign_offsets(staged_df, log, order_cols or [SEQUENCE_COLUMN]), token
        )


def republish_records(records: DataFrame, log: Log, token: str | None = None) -> None:
    """Publish another log's records in log order, partitioned by ``key_text``.

    The original position is kept in ``source_partition`` and ``source_offset``.
    """
    source_cols = ("source_partition", "source_offset")
    publish_records(
        records.withColumnsRenamed(dict(zip(POSITION_COLUMNS, source_cols))),
        log,
        source_cols,
        token,
    )


def build_delivery_receipts(written_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return positions and write times from the log, so only persisted records are acknowledged."""
    return written_df.select(
        *passthrough_cols,
        as_text("rec_key").alias("key_text"),
        "topic",
        *POSITION_COLUMNS,
        F.col("created_at").alias("written_at"),
    )

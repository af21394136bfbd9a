"""Keyed, partitioned logs. Jobs accept any :class:`Log`, whether backed by Parquet or Kafka."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import PurePosixPath
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.schemas import LOG_SCHEMA
from logloom.sinks.summaries import update_incremental_summary
from logloom.sinks.tables import AppendTable
from logloom.sources import files
from logloom.sources.landing import LandedTable

END_OFFSETS_SCHEMA = "partition_no BIGINT, end_offset BIGINT"


class Log(Protocol):
    """One topic of raw records with the columns of ``LOG_SCHEMA``."""

    partitions: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the log."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset. The job's checkpoint tracks progress."""

    def append(self, records: DataFrame, token: str | None = None) -> None:
        """Append records with assigned positions. ``token`` identifies the write on replay."""

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        """Return the next offset to assign, as ``end_offset``, for each ``partition_no``."""


@dataclass(frozen=True)
class ParquetLog:
    """A log backed by a Parquet file or directory. Appends are atomic and idempotent per token.

    ``topic`` and ``partitions`` apply to writes. Without a topic, records keep their own or default
    to the directory name. ``extra_columns`` declares additional columns stored with each record,
    and ``by_partition`` writes each partition to its own directory. ``options`` are passed to the
    stream reader; ``maxBytesPerTrigger`` limits the batch size.
    """

    path: str
    topic: str | None = None
    partitions: int = 8
    extra_columns: tuple[str, ...] = ()
    by_partition: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> AppendTable:
        schema = ", ".join([LOG_SCHEMA, *self.extra_columns])
        return AppendTable(
            self.path, schema, ("partition_no",) if self.by_partition else ()
        )

    @property
    def landed(self) -> LandedTable:
        return LandedTable(self.path, self.table.schema, self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.landed.read(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        # Declare the partition columns and put them last, so that a stream started on an empty log
        # keeps its schema when the first partition directory appears.
        partition_columns = ["commit", *self.table.partition_by]
        declared_schema = StructType.fromDDL(f"{self.table.schema}, commit STRING")
        names = [
            name for name in declared_schema.names if name not in partition_columns
        ] + partition_columns
        schema = StructType([declared_schema[name] for name in names])
        landed_table = LandedTable(self.path, schema.toDDL(), self.options)
        return landed_table.stream(spark).select(*self.table.columns)

    def create(self, spark: SparkSession) -> "ParquetLog":
        """Create the log directory so that it can be read before the first write."""
        files.make_directory(spark, self.path)
        return self

    def append(self, records: DataFrame, token: str | None = None) -> None:
        if self.topic or "topic" not in records.columns:
            topic = self.topic or PurePosixPath(self.path).name
            records = records.withColumn("topic", F.lit(topic))
        self.table.append(records, token)

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        def merge_end_offsets(
            stored_offsets: DataFrame, new_records: DataFrame
        ) -> DataFrame:
            offsets = new_records.selectExpr(
                "partition_no", "offset_no + 1 AS end_offset"
            ).union(stored_offsets)
            return offsets.groupBy("partition_no").agg(
                F.max("end_offset").alias("end_offset")
            )

        return update_incremental_summary(
            spark, self.table, "end_offsets", END_OFFSETS_SCHEMA, merge_end_offsets
        )

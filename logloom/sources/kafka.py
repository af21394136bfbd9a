"""Logs backed by Kafka topics. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.schemas import POSITION_COLUMNS
from logloom.sinks.tables import empty_dataframe
from logloom.sources.logs import END_OFFSETS_SCHEMA


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Writes use ``acks=all`` and have at-least-once semantics.

    Kafka partitions written records by key and assigns its own offsets. ``options`` are passed to
    the connector: ``maxOffsetsPerTrigger`` limits the batch size and ``minPartitions`` splits large
    partitions.
    """

    servers: str
    topic: str
    partitions: int = 8
    group: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return _to_log_schema(
            spark.read.format("kafka").options(**self._reader_options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return _to_log_schema(
            spark.readStream.format("kafka").options(**self._reader_options).load()
        )

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Write records, routing each key through a single producer to preserve per-key order."""
        shuffle_key = F.expr(
            "nvl2(rec_key, xxhash64(rec_key), xxhash64(partition_no, offset_no))"
        )
        writer_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
        }
        (
            df.repartition(shuffle_key)
            .sortWithinPartitions(*POSITION_COLUMNS)
            .selectExpr("rec_key AS key", "rec_value AS value")
            .write.format("kafka")
            .options(**{**writer_options, **self.options})
            .mode("append")
            .save()
        )

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, as the positions of new records only determine send order."""
        return empty_dataframe(spark, END_OFFSETS_SCHEMA)

    @property
    def _reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **({"kafka.group.id": self.group} if self.group else {}),
            **self.options,
        }


def _to_log_schema(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.selectExpr(
        "topic",
        "bigint(partition) AS partition_no",
        "offset AS offset_no",
        "timestamp AS created_at",
        "key AS rec_key",
        "value AS rec_value",
    )

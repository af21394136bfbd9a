"""Compaction of raw logs, and reports on their keys, sizes and schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.avro_logs import DECODABLE
from logloom.operators.ordered import last_per_key


def compact_log(log: DataFrame) -> DataFrame:
    """Keeps the latest record per partition and key, dropping null keys and tombstoned keys."""
    latest = last_per_key(
        log.filter("rec_key IS NOT NULL"), ["partition_no", "rec_key"], ["offset_no"]
    )
    return latest.filter("rec_value IS NOT NULL")


def partition_profile(
    logs: DataFrame, partition_cols: Sequence[str] = ("partition_no",)
) -> DataFrame:
    """Reports the size, offset range and key skew of each partition."""
    key_stats = logs.groupBy(*partition_cols, "rec_key").agg(
        F.count("*").alias("records"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        F.expr("count_if(rec_value IS NULL) AS tombstones"),
        F.expr("sum(coalesce(octet_length(rec_value), 0)) AS value_bytes"),
    )
    return key_stats.groupBy(*partition_cols).agg(
        F.sum("records").alias("records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.expr("sum(if(rec_key IS NULL, records, 0)) AS null_keys"),
        F.sum("tombstones").alias("tombstones"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count("rec_key").alias("distinct_keys"),
        F.expr("max(if(rec_key IS NULL, 0, records)) AS top_key_records"),
    )


def keys_across_partitions(log: DataFrame) -> DataFrame:
    """Finds keys that span partitions, with their main partition and the record count outside it."""
    return (
        log.filter("rec_key IS NOT NULL")
        .groupBy("rec_key", "partition_no")
        .count()
        .groupBy("rec_key")
        .agg(
            F.count("*").alias("partition_count"),
            F.sum("count").alias("records"),
            F.expr("min(struct(-count AS rank, partition_no)) AS main"),
        )
        .filter("partition_count > 1")
        .selectExpr(
            "hex(rec_key) AS key_hex",
            "partition_count",
            "records",
            "main.partition_no AS main_partition",
            "records + main.rank AS stray_records",
        )
    )


def schema_usage(decoded: DataFrame, registry: DataFrame) -> DataFrame:
    """Reports record count, decodable count and time range per ``log_name`` and writer schema."""
    usage = (
        decoded.filter("schema_id IS NOT NULL")
        .groupBy("log_name", "schema_id")
        .agg(
            F.count("*").alias("records"),
            F.expr(f"count_if({DECODABLE}) AS decodable_records"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
    return usage.join(registry, "schema_id", "left").selectExpr(
        "log_name",
        "schema_id AS writer_schema_id",
        "subject",
        "version_no",
        "records",
        "decodable_records",
        "first_seen",
        "last_seen",
    )


def value_size_quantiles(
    logs: DataFrame, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Computes value size quantiles per ``log_name`` from a size histogram.

    The maximum message size bounds the histogram, so it is as compact as a sketch but exact.
    """
    histogram = (
        logs.filter("rec_value IS NOT NULL")
        .groupBy(
            "log_name", F.octet_length("rec_value").cast("long").alias("approx_bytes")
        )
        .count()
    )
    log_window = Window.partitionBy("log_name")
    return (
        histogram.withColumns(
            {
                "value_count": F.sum("count").over(log_window),
                "reached": F.sum("count").over(log_window.orderBy("approx_bytes")),
            }
        )
        .withColumn("per_mille", F.explode(F.lit(list(per_mille))))
        .filter(
            "(value_count * per_mille + 999) div 1000 BETWEEN reached - count + 1 AND reached"
        )
        .select("log_name", "per_mille", "value_count", "approx_bytes")
    )

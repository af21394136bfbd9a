"""Serialization and deserialization for string logs, count logs and messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.binary import COUNT_BYTES, bytes_to_count, count_to_bytes
from logloom.functions.text import as_text
from logloom.schemas import MESSAGE


def decode_string_log(log: DataFrame) -> DataFrame:
    """Adds ``key_text`` and ``value_text`` to a raw log, preserving nulls."""
    return log.withColumns(
        {"key_text": as_text("rec_key"), "value_text": as_text("rec_value")}
    )


def encode_string_log(df: DataFrame) -> DataFrame:
    """Encodes ``key_text`` and ``value_text`` as UTF-8 into ``rec_key`` and ``rec_value``."""
    return df.withColumns(
        {
            "rec_key": F.expr("binary(key_text)"),
            "rec_value": F.expr("binary(value_text)"),
        }
    )


def decode_count_log(log: DataFrame) -> DataFrame:
    """Adds ``key_text``, ``count_value`` and a ``verdict`` of ok, tombstone or bad_size."""
    decode_status = (
        F.when(F.col("rec_value").isNull(), "tombstone")
        .when(F.octet_length("rec_value") == COUNT_BYTES, "ok")
        .otherwise("bad_size")
    )
    return log.withColumns(
        {
            "key_text": as_text("rec_key"),
            "verdict": decode_status,
            "count_value": bytes_to_count("rec_value"),
        }
    )


def encode_count_log(df: DataFrame) -> DataFrame:
    """Encodes ``key_text`` as ``rec_key`` and ``count_value`` as an 8-byte ``rec_value``."""
    return df.withColumns(
        {
            "rec_key": F.expr("binary(key_text)"),
            "rec_value": count_to_bytes("count_value"),
        }
    )


def with_hex(log: DataFrame) -> DataFrame:
    """Adds the hex-encoded raw key and value as ``key_hex`` and ``value_hex``."""
    return log.withColumns(
        {"key_hex": F.hex("rec_key"), "value_hex": F.hex("rec_value")}
    )


def messages_to_json(messages: DataFrame) -> DataFrame:
    """Serializes each message to a JSON ``body`` with all four fields, including nulls."""
    columns = [F.col(field.column) for field in MESSAGE.fields]
    return messages.withColumn("body", _json_object(columns, keep_nulls=True))


def messages_to_compact_json(messages: DataFrame) -> DataFrame:
    """Serializes each message to a JSON ``body``, omitting null and empty fields."""
    columns = [F.nullif(F.col(field.column), F.lit("")) for field in MESSAGE.fields]
    return messages.withColumn("body", _json_object(columns, keep_nulls=False))


def _json_object(columns: list[Column], keep_nulls: bool) -> Column:
    aliased = (
        column.alias(field.name) for column, field in zip(columns, MESSAGE.fields)
    )
    return F.to_json(
        F.struct(*aliased), {"ignoreNullFields": str(not keep_nulls).lower()}
    )

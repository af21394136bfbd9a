"""Decodes and encodes logs of framed Avro values, in batch or streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import avro
from logloom.functions.text import as_text
from logloom.operators.barrier import with_struct_fields
from logloom.schemas import LOG_SCHEMA, Field, RecordType
from logloom.sources.registry import Registry

DEAD_LETTER_SCHEMA = f"{LOG_SCHEMA}, fault STRING"

# Filter predicates for a decoded log. Every row matches exactly one.
DECODABLE = "verdict = 'ok'"
TOMBSTONE = "verdict = 'tombstone'"
UNDECODABLE = "verdict NOT IN ('ok', 'tombstone')"


def decode_avro_log(
    log: DataFrame, record_type: RecordType, registry: Registry
) -> DataFrame:
    """Adds ``key_text``, ``schema_id``, ``verdict`` and the record type's columns to a raw log.

    Each value is decoded with the writer schema its header references, matching fields by name and
    type. ``verdict`` is ``ok``, ``tombstone`` or the first applicable error among ``bad_header``,
    ``unknown_schema``, ``wrong_schema`` and ``bad_body``. Record columns are null unless it is ``ok``.
    """
    field_locations = avro.locate_fields(
        "rec_value",
        record_type,
        registry.readable_as(record_type),
        list(registry.layouts),
    )
    status_literals = ", ".join(f"'{status}'" for status in avro.DECODE_STATUSES)
    return with_struct_fields(log, field_locations).select(
        *log.columns,
        as_text("rec_key").alias("key_text"),
        F.expr("bigint(schema_id) AS schema_id"),
        F.expr(f"elt(verdict_no + 1, {status_literals}) AS verdict"),
        *(_read_field(field).alias(field.column) for field in record_type.fields),
    )


def encode_avro_log(df: DataFrame, record_type: RecordType) -> DataFrame:
    """Encodes ``key_text`` as ``rec_key`` and the record type's columns as ``rec_value``.

    A row with null fields, such as a decoded tombstone, gets a null value.
    """
    return df.withColumns(
        {
            "rec_key": F.expr("binary(key_text)"),
            "rec_value": avro.encode_framed_value(record_type),
        }
    )


def with_framed_value(df: DataFrame, record_type: RecordType) -> DataFrame:
    """Adds the Avro-encoded record as ``framed_value``, which is null for a decoded tombstone."""
    return df.withColumn("framed_value", avro.encode_framed_value(record_type))


def _read_field(field: Field) -> Column:
    value = avro.extract_field_value("rec_value", field)
    if field.default is None:
        return value
    return F.when(F.expr(DECODABLE), F.coalesce(value, F.lit(field.default)))

"""Jobs that transform one log into another, record by record.

A Parquet sink preserves record positions, so only ``relay_log`` has to shuffle a large batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.text import as_text
from logloom.operators.avro_logs import (
    DECODABLE,
    UNDECODABLE,
    decode_avro_log,
    with_framed_value,
)
from logloom.operators.formats import decode_string_log, encode_string_log
from logloom.operators.publishing import republish_records
from logloom.operators.records import upper_fields, upper_values, with_audit_line
from logloom.schemas import PERSON
from logloom.sinks.outputs import to_log, to_table, write_outputs
from logloom.sinks.tables import AppendTable
from logloom.sources.avro_source import AvroSource
from logloom.sources.logs import Log
from logloom.sources.registry import Registry
from logloom.streaming.decoding import start_decoding
from logloom.streaming.in_order import start_ordered_stream


def audit_table(path: str) -> AppendTable:
    """Return the audit table, which has one human-readable line per person record read."""
    return AppendTable(path, "partition_no BIGINT, offset_no BIGINT, audit_line STRING")


def uppercase_text(
    spark: SparkSession,
    source: Log,
    sink: Log,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Uppercase every value in a string log."""

    def write_batch(records: DataFrame, token: str) -> None:
        sink.append(encode_string_log(upper_values(decode_string_log(records))), token)

    return start_ordered_stream(spark, source, write_batch, checkpoint, interval)


def uppercase_people(
    spark: SparkSession,
    source: AvroSource,
    sink: Log,
    audit: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Uppercase every field of each person record and audit the input. Tombstones pass through."""

    def transform(people: DataFrame) -> DataFrame:
        return with_framed_value(upper_fields(with_audit_line(people)), PERSON)

    outputs = [
        to_table(audit_table(audit), DECODABLE),
        to_log(sink, f"NOT {UNDECODABLE}", rec_value="framed_value"),
    ]
    return start_decoding(
        spark, source, PERSON, outputs, checkpoint, interval, transform, widened=True
    )


def tap_people(
    spark: SparkSession,
    source: Log,
    registry: Registry,
    sink: Log,
    audit: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Forward every record byte for byte and write an audit line per decodable person record."""

    def write_batch(records: DataFrame, token: str) -> None:
        people = with_audit_line(
            decode_avro_log(records, PERSON, registry.current(spark))
        )
        write_outputs(
            people, [to_table(audit_table(audit), DECODABLE), to_log(sink)], token
        )

    return start_ordered_stream(spark, source, write_batch, checkpoint, interval)


def relay_log(
    spark: SparkSession,
    source: Log,
    sink: Log,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Republish a log's records to another log, such as from files to a broker or vice versa.

    Records are partitioned by key and assigned new offsets. Per-key order is preserved.
    """

    def write_batch(records: DataFrame, token: str) -> None:
        republish_records(
            records.withColumn("key_text", as_text("rec_key")), sink, token
        )

    return start_ordered_stream(spark, source, write_batch, checkpoint, interval)

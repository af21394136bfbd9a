"""Batch jobs that rewrite an entire log or rebuild a table from it."""

from pyspark.sql import SparkSession

from logloom.operators import counts, history, log_upkeep
from logloom.operators.avro_logs import (
    DECODABLE,
    UNDECODABLE,
    decode_avro_log,
    with_framed_value,
)
from logloom.operators.formats import decode_count_log
from logloom.operators.publishing import republish_records
from logloom.operators.records import key_by_name
from logloom.schemas import PERSON, POSITION_COLUMNS, RecordType
from logloom.sinks.outputs import to_log, write_outputs
from logloom.sinks.tables import AppendTable
from logloom.sources.avro_source import AvroSource
from logloom.sources.logs import Log
from logloom.sources.registry import Registry
from logloom.workspace import Scratch


def compact_log(
    spark: SparkSession, source: Log, sink: Log, token: str | None = None
) -> None:
    """Write the latest record per key and partition, keeping offsets and dropping deleted keys."""
    sink.append(log_upkeep.compact_log(source.read(spark)), token)


def clean_log(
    spark: SparkSession,
    source: AvroSource,
    record: RecordType,
    sink: Log,
    token: str | None = None,
) -> None:
    """Quarantine undecodable records that would block a consumer and copy the rest unchanged."""
    valid_output = to_log(sink, f"NOT {UNDECODABLE}")
    write_outputs(
        source.read(spark, record), [source.dead_letter_output, valid_output], token
    )


def migrate_log(
    spark: SparkSession,
    source: AvroSource,
    record: RecordType,
    sink: Log,
    token: str | None = None,
) -> None:
    """Migrate a log to a single schema, filling in defaults, so older schemas can be retired."""
    migrated_df = with_framed_value(source.read(spark, record), record)
    valid_output = to_log(sink, f"NOT {UNDECODABLE}", rec_value="framed_value")
    write_outputs(migrated_df, [source.dead_letter_output, valid_output], token)


def rekey_by_name(
    spark: SparkSession,
    source: Log,
    registry: Registry,
    sink: Log,
    token: str | None = None,
) -> None:
    """Republish unchanged person values keyed by name, so equal names share a partition."""
    people_df = decode_avro_log(source.read(spark), PERSON, registry).filter(DECODABLE)
    rekeyed_df = key_by_name(people_df).selectExpr(
        *POSITION_COLUMNS,
        "created_at",
        "key_text",
        "binary(key_text) AS rec_key",
        "rec_value",
    )
    republish_records(rekeyed_df, sink, token)


def restored_counts_table(path: str) -> AppendTable:
    """Return the table of counts per key, with the partition and offset each was restored from."""
    return AppendTable(
        path,
        "key_text STRING, count_value BIGINT, partition_no BIGINT, offset_no BIGINT",
    )


def restore_counts(
    spark: SparkSession, changelog: Log, table: str, token: str | None = None
) -> None:
    """Restore a lost count store from its changelog into a new table."""
    restored_df = counts.restore_counts(decode_count_log(changelog.read(spark)))
    restored_counts_table(table).create(restored_df, token)


def person_history_table(path: str) -> AppendTable:
    """Return the SCD Type 2 table of person versions."""
    return AppendTable(
        path,
        "person_id STRING, version_no BIGINT, person_name STRING, lastname STRING, records BIGINT, "
        "valid_from TIMESTAMP, valid_to TIMESTAMP, is_current BOOLEAN",
    )


def build_history(
    spark: SparkSession,
    source: Log,
    registry: Registry,
    table: str,
    token: str | None = None,
) -> None:
    """Build a new SCD Type 2 table of each id's versions from a person log."""
    people_df = decode_avro_log(source.read(spark), PERSON, registry)
    with Scratch(spark) as scratch:
        person_history_table(table).create(
            history.person_history(people_df, scratch), token
        )

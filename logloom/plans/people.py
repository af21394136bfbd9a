"""Queries that transform and deduplicate the person log."""

from pyspark.sql import DataFrame, SparkSession

from logloom.batch import rewriting
from logloom.functions.text import as_text
from logloom.operators import dedup
from logloom.operators.avro_logs import DECODABLE, decode_avro_log
from logloom.operators.formats import with_hex
from logloom.plans.run import RunContext
from logloom.schemas import DETAILED_PERSON, PERSON, POSITION_COLUMNS
from logloom.sources.catalog import Catalog
from logloom.sources.logs import Log
from logloom.sources.registry import Registry
from logloom.streaming import deduplicating, transforms
from logloom.streaming.runner import await_queries


def decode_mixed_schema_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read decodable people with the latest schema, defaulting fields not in the writer schema."""
    catalog = Catalog(spark, data_dir)
    people = decode_avro_log(
        catalog.table("person_log"), DETAILED_PERSON, catalog.registry
    )
    return people.filter(DECODABLE).selectExpr(
        *POSITION_COLUMNS,
        "schema_id AS writer_schema_id",
        *PERSON.columns,
        "middlename",
        "birth_year",
        "verified",
    )


def uppercase_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase person fields and return the output log. Keys and tombstones are unchanged."""
    run = RunContext(spark, data_dir, "uppercase-people")
    source = run.avro_source("person_log")
    sink = run.new_log("upper-people")
    await_queries(
        transforms.uppercase_people(
            spark, source, sink, run.path("audit"), run.checkpoint
        )
    )
    return _read_person_log(spark, sink).select(
        *POSITION_COLUMNS, "key_text", *PERSON.columns, "value_hex"
    )


def people_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a pass-through job and return its audit trail, one 'id name lastname' line per person."""
    run = RunContext(spark, data_dir, "people-audit")
    source = run.tables.log("person_log")
    sink = run.new_log("people")
    audit_path = run.path("audit")
    await_queries(
        transforms.tap_people(
            spark, source, run.tables.registry, sink, audit_path, run.checkpoint
        )
    )
    return transforms.audit_table(audit_path).read(spark)


def dedup_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deduplication job and return its log of the first correctly keyed record per id."""
    run = RunContext(spark, data_dir, "dedup-people")
    sink = run.new_log("unique-people")
    await_queries(
        deduplicating.dedup_people(
            spark, run.avro_source("person_log"), sink, run.checkpoint
        )
    )
    return _read_person_log(spark, sink).select(
        *PERSON.columns, *POSITION_COLUMNS, "value_hex"
    )


def people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first correctly keyed person record per id, using a stateless batch query."""
    return dedup.first_people(Catalog(spark, data_dir).decoded("person_log"))


def dedup_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why deduplication keeps or drops each person record."""
    return dedup.explain_drops(Catalog(spark, data_dir).decoded("person_log"))


def dedup_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate person records by id, suppressing duplicates for 24 hours."""
    run = RunContext(spark, data_dir, "throttle-people")
    sink = run.new_log("daily-people")
    await_queries(
        deduplicating.throttle_people(
            spark, run.avro_source("person_log"), sink, run.checkpoint
        )
    )
    return _read_person_log(spark, sink).select(
        *POSITION_COLUMNS, "created_at", *PERSON.columns
    )


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each id's version history, including changes that deduplication drops."""
    run = RunContext(spark, data_dir, "person-history")
    table_path = run.path("history")
    rewriting.build_history(
        spark, run.tables.log("person_log"), run.tables.registry, table_path
    )
    return rewriting.person_history_table(table_path).read(spark)


def compact_person_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the person log to the latest record per key and partition, dropping deleted keys."""
    run = RunContext(spark, data_dir, "compact-people")
    sink = run.new_log("compacted-people")
    rewriting.compact_log(spark, run.tables.log("person_log"), sink)
    return with_hex(sink.read(spark)).select(
        *POSITION_COLUMNS, "created_at", "key_hex", "value_hex"
    )


def repartition_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the person log by name into 16 partitions and return the old and new positions."""
    run = RunContext(spark, data_dir, "people-by-name")
    lineage_columns = ("source_partition BIGINT", "source_offset BIGINT")
    sink = run.new_log(
        "people-by-name",
        partitions=16,
        extra_columns=lineage_columns,
        by_partition=True,
    )
    rewriting.rekey_by_name(
        spark, run.tables.log("person_log"), run.tables.registry, sink
    )
    repartitioned = sink.read(spark).withColumn("key_text", as_text("rec_key"))
    return repartitioned.selectExpr(
        "source_partition AS partition_no",
        "source_offset AS offset_no",
        "key_text",
        "partition_no AS new_partition",
        "offset_no AS new_offset",
        "hex(rec_value) AS value_hex",
    )


def _read_person_log(spark: SparkSession, log: Log) -> DataFrame:
    return with_hex(decode_avro_log(log.read(spark), PERSON, Registry.of(PERSON)))

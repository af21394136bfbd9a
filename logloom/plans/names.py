"""Queries that count person records by name or process an existing count changelog."""

from pyspark.sql import DataFrame, SparkSession

from logloom.batch import rewriting
from logloom.operators import counts, formats
from logloom.operators.records import key_by_name
from logloom.operators.sketches import estimate_counts
from logloom.plans.run import RunContext
from logloom.schemas import POSITION_COLUMNS
from logloom.sources.catalog import Catalog
from logloom.streaming import counting, deduplicating
from logloom.streaming.runner import await_queries


def count_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person records per name in a single batch."""
    people = Catalog(spark, data_dir).records("person_log")
    return counts.count_by_key(key_by_name(people)).toDF("person_name", "records")


def same_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name count job's changelog. A name with n records has running counts 1 to n."""
    run = RunContext(spark, data_dir, "name-counts")
    sink = run.new_log("name-counts")
    await_queries(
        counting.count_names(spark, run.avro_source("person_log"), sink, run.checkpoint)
    )
    return formats.decode_count_log(sink.read(spark)).selectExpr(
        "key_text AS person_name",
        "count_value AS running_count",
        "hex(rec_value) AS value_hex",
    )


def count_changelog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each person record's running name count, in log order, in a single batch."""
    people = key_by_name(Catalog(spark, data_dir).records("person_log"))
    changelog = counts.count_changelog(people.select(*POSITION_COLUMNS, "key_text"))
    return changelog.withColumnRenamed("key_text", "person_name")


def top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent names, with the number of people and last names for each."""
    return counts.top_names(Catalog(spark, data_dir).records("person_log"))


def distinct_people_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct people per uppercased name with a streaming job."""
    run = RunContext(spark, data_dir, "people-per-name")
    source = run.avro_source("person_log")
    table_path = run.path("counts")
    await_queries(
        deduplicating.count_distinct_people(spark, source, table_path, run.checkpoint)
    )
    return deduplicating.people_per_name_table(table_path).read(spark)


def hourly_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per name and event-time hour with a streaming job, including late records."""
    run = RunContext(spark, data_dir, "hourly-names")
    table_path = run.path("hours")
    await_queries(
        counting.count_names_hourly(
            spark, run.avro_source("person_log"), table_path, run.checkpoint
        )
    )
    return counting.hourly_names_table(table_path).read(spark)


def approx_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the count of each requested name from a fixed-size sketch that never undercounts."""
    run = RunContext(spark, data_dir, "name-sketch")
    table_path = run.path("sketch")
    await_queries(
        counting.sketch_names(
            spark, run.avro_source("person_log"), table_path, run.checkpoint
        )
    )
    lookups = run.tables.table("lookups").filter(
        "lookup_kind = 'name' AND wanted IS NOT NULL"
    )
    estimates = estimate_counts(
        lookups.selectExpr("wanted AS key_text"),
        counting.name_sketch_table(table_path).read(spark),
    )
    return estimates.withColumnRenamed("key_text", "person_name")


def decode_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each count log record with its decoded count or the reason it was not decoded."""
    return _read_count_changelog(spark, data_dir).select(
        *POSITION_COLUMNS, "key_text", "verdict", "count_value"
    )


def count_changelog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report single increments, merged updates, duplicates and rollbacks per count log key."""
    return counts.audit_changelog(_read_count_changelog(spark, data_dir))


def restore_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the count store from its changelog and return each count with its source record."""
    run = RunContext(spark, data_dir, "restored-counts")
    rewriting.restore_counts(spark, run.tables.log("count_log"), run.path("counts"))
    return rewriting.restored_counts_table(run.path("counts")).read(spark)


def resume_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore name counts from the count log, resume on the person log and return the totals."""
    run = RunContext(spark, data_dir, "resumed-counts")
    changelog = run.tables.log("count_log")
    source = run.avro_source("person_log")
    table_path = run.path("totals")
    await_queries(
        counting.resume_name_counts(
            spark, changelog, source, table_path, run.checkpoint
        )
    )
    return counting.resumed_names_table(table_path).read(spark)


def _read_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return formats.decode_count_log(Catalog(spark, data_dir).table("count_log"))

"""Queries over the string log."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import counts, search
from logloom.operators.formats import decode_count_log, decode_string_log
from logloom.plans.run import RunContext
from logloom.schemas import POSITION_COLUMNS
from logloom.sources.catalog import Catalog
from logloom.streaming import counting
from logloom.streaming.runner import await_queries
from logloom.streaming.transforms import uppercase_text


def decode_text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string log record with its key and value decoded as text."""
    texts = Catalog(spark, data_dir).texts()
    return texts.select(*POSITION_COLUMNS, "created_at", "key_text", "value_text")


def uppercase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase every value and return the output log. Keys and positions are unchanged."""
    run = RunContext(spark, data_dir, "uppercase-text")
    sink = run.new_log("upper-phrases")
    await_queries(
        uppercase_text(spark, run.tables.log("text_log"), sink, run.checkpoint)
    )
    return decode_string_log(sink.read(spark)).select(
        *POSITION_COLUMNS, "key_text", "value_text"
    )


def anagram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anagram job's changelog. A class with n records has running counts 1 to n."""
    run = RunContext(spark, data_dir, "anagram-counts")
    sink = run.new_log("anagram-counts")
    await_queries(
        counting.count_anagrams(spark, run.tables.log("text_log"), sink, run.checkpoint)
    )
    return decode_count_log(sink.read(spark)).selectExpr(
        "key_text AS anagram_key",
        "count_value AS running_count",
        "hex(rec_value) AS value_hex",
    )


def anagram_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count and latest record per anagram class with a streaming job."""
    run = RunContext(spark, data_dir, "anagram-totals")
    table_path = run.path("totals")
    await_queries(
        counting.total_anagrams(
            spark, run.tables.log("text_log"), table_path, run.checkpoint
        )
    )
    return counting.anagram_totals_table(table_path).read(spark)


def caseless_anagram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case-insensitive anagram totals by chaining the uppercase and count jobs."""
    run = RunContext(spark, data_dir, "caseless-anagrams")
    upper_log = run.new_log("upper-phrases")
    table_path = run.path("totals")
    await_queries(
        uppercase_text(
            spark, run.tables.log("text_log"), upper_log, f"{run.checkpoint}/upper"
        )
    )
    await_queries(
        counting.total_anagrams(
            spark, upper_log, table_path, f"{run.checkpoint}/totals"
        )
    )
    return (
        counting.anagram_totals_table(table_path)
        .read(spark)
        .select("anagram_key", "total")
    )


def anagram_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anagram classes with at least two spellings, each with its most frequent spelling."""
    return counts.anagram_classes(Catalog(spark, data_dir).texts())


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per key, excluding records with a null key or value."""
    non_null_records = Catalog(spark, data_dir).texts().filter("rec_value IS NOT NULL")
    return counts.count_by_key(non_null_records).withColumnRenamed("total", "records")


def find_first_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record in log order whose value exactly matches each phrase lookup."""
    catalog = Catalog(spark, data_dir)
    return search.find_first_by_value(catalog.lookups("phrase"), catalog.texts())

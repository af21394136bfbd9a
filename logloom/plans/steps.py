"""Batch queries that preview individual job transformations without writing output."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import formats, records
from logloom.operators.counts import count_by_key
from logloom.schemas import MESSAGE, PERSON, POSITION_COLUMNS
from logloom.sources.catalog import Catalog


def upper_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string record's key and uppercased value."""
    uppercased = records.upper_values(Catalog(spark, data_dir).texts())
    return uppercased.select(*POSITION_COLUMNS, "key_text", "value_text")


def upper_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase each person record's fields, leaving the record key unchanged."""
    uppercased = records.upper_fields(Catalog(spark, data_dir).records("person_log"))
    return uppercased.select(*POSITION_COLUMNS, "key_text", *PERSON.columns)


def key_by_anagram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string value with the grouping key used by the anagram count job."""
    keyed = records.key_by_anagram(Catalog(spark, data_dir).texts())
    return keyed.select(*POSITION_COLUMNS, "key_text", "value_text")


def key_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person record with the grouping key used by the name count job."""
    keyed = records.key_by_name(Catalog(spark, data_dir).records("person_log"))
    return keyed.select(*POSITION_COLUMNS, "key_text", *PERSON.columns)


def key_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored message with the record key used for publishing."""
    keyed = records.key_by_id(Catalog(spark, data_dir).table("message_store"))
    return keyed.select("key_text", *MESSAGE.columns)


def filter_key_matches_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplication candidates: person records whose key matches their id."""
    valid = records.filter_key_matches_id(
        Catalog(spark, data_dir).decoded("person_log")
    )
    return valid.select(*POSITION_COLUMNS, *PERSON.columns)


def flatten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each logged message into the row that would be written to a store."""
    return records.flatten_messages(Catalog(spark, data_dir).records("message_log"))


def encode_string_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode each string record as bytes, with malformed sequences repaired."""
    encoded = formats.encode_string_log(Catalog(spark, data_dir).texts())
    return formats.with_hex(encoded).select(*POSITION_COLUMNS, "key_hex", "value_hex")


def encode_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the final count for each name in the person log as a count log record."""
    people = records.key_by_name(Catalog(spark, data_dir).records("person_log"))
    totals = count_by_key(people).withColumnRenamed("total", "count_value")
    return formats.with_hex(formats.encode_count_log(totals)).select(
        "key_hex", "value_hex"
    )

"""Queries that load, read, export and publish stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.batch.exchanging import (
    export_messages,
    incomplete_records_table,
    load_dumps,
    publish_table,
)
from logloom.functions.text import as_text
from logloom.operators import formats, search
from logloom.plans.run import RunContext
from logloom.schemas import MESSAGE, MESSAGE_TOPIC, POSITION_COLUMNS, SUBSCRIBER
from logloom.sources.catalog import Catalog


def load_store_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new store from dumps and return one row per id, with its source dump and entry."""
    run = RunContext(spark, data_dir, "seeded-store")
    dumps = run.tables.table("store_dumps")
    return load_dumps(spark, dumps, run.path("messages"), run.path("unusable"))


def lookup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored message and status 200 for each message lookup, or 404 if not found."""
    catalog = Catalog(spark, data_dir)
    return search.lookup_messages(
        catalog.lookups("message"), catalog.table("message_store")
    )


def export_message_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the message store as JSON Lines, including null fields, and return the lines."""
    run = RunContext(spark, data_dir, "store-export")
    export_messages(spark, run.tables.table("message_store"), run.path("bodies"))
    exported = spark.read.text(run.path("bodies")).toDF("body")
    return exported.select(F.get_json_object("body", "$.id").alias("msg_id"), "body")


def messages_to_compact_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored message as a JSON request body, omitting null and empty fields."""
    store = Catalog(spark, data_dir).table("message_store")
    return formats.messages_to_compact_json(store).select("msg_id", "body")


def republish_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the store and return each message's log record, or its missing field if rejected."""
    run = RunContext(spark, data_dir, "republish")
    log = run.new_log(MESSAGE_TOPIC)
    rejects_table = incomplete_records_table(run.path("incomplete"), MESSAGE)
    publish_table(
        spark, run.tables.table("message_store"), MESSAGE, log, rejects_table.path
    )
    published = formats.with_hex(log.read(spark)).withColumn(
        "msg_id", as_text("rec_key")
    )
    results = published.unionByName(rejects_table.read(spark), allowMissingColumns=True)
    return results.select("msg_id", "missing_field", "value_hex")


def publish_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each complete subscriber row as an Avro record keyed by id and return the log."""
    run = RunContext(spark, data_dir, "publish-subscribers")
    log = run.new_log("subscribers-v1")
    publish_table(
        spark, run.tables.table("subscribers"), SUBSCRIBER, log, run.path("incomplete")
    )
    return formats.with_hex(log.read(spark)).select(
        as_text("rec_key").alias("key_text"), "value_hex"
    )


def decode_subscriber_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber log record with its decoded fields or the reason it was not decoded."""
    decoded = Catalog(spark, data_dir).decoded("subscriber_log")
    return decoded.select(*POSITION_COLUMNS, "key_text", "verdict", *SUBSCRIBER.columns)

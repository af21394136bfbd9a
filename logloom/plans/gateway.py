"""Queries over the requests that clients posted."""

from pyspark.sql import DataFrame, SparkSession

from logloom.batch import intake
from logloom.functions.text import as_text
from logloom.operators import messages, publishing, validation
from logloom.operators.avro_logs import decode_avro_log
from logloom.operators.formats import with_hex
from logloom.plans.run import RunContext
from logloom.schemas import MESSAGE, MESSAGE_TOPIC
from logloom.sinks.message_store import InsertOnlyStore
from logloom.sources.catalog import Catalog
from logloom.sources.logs import ParquetLog
from logloom.sources.registry import Registry
from logloom.streaming import ingest
from logloom.streaming.correlating import match_requests, matches_table
from logloom.streaming.runner import await_queries


def read_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON body of each valid request into typed message columns."""
    accepted = validation.get_accepted_messages(
        Catalog(spark, data_dir).table("message_requests")
    )
    return accepted.select("request_id", *MESSAGE.columns)


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split requests into accepted (202) and rejected (400) tables and return status and reason."""
    run = RunContext(spark, data_dir, "validation")
    accepted_path = run.path("accepted")
    rejects_path = run.path("rejects")
    intake.validate_requests(
        spark, run.tables.table("message_requests"), accepted_path, rejects_path
    )
    return (
        intake.accepted_requests_table(accepted_path)
        .read(spark)
        .unionByName(
            intake.rejected_requests_table(rejects_path).read(spark),
            allowMissingColumns=True,
        )
        .select("request_id", "status_code", "reason")
    )


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return one Avro record per valid request, keyed by message id."""
    run = RunContext(spark, data_dir, "ingest")
    requests = run.tables.landed("message_requests")
    sink = _create_message_log(run)
    await_queries(
        ingest.ingest_messages(
            spark, requests, sink, run.path("rejects"), run.checkpoint
        )
    )
    return with_hex(sink.read(spark)).select(
        "request_id", "topic", as_text("rec_key").alias("key_text"), "value_hex"
    )


def delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid request and return its topic, partition, offset and timestamp."""
    run = RunContext(spark, data_dir, "receipts")
    sink = _create_message_log(run)
    intake.publish_requests(
        spark, run.tables.table("message_requests"), sink, run.path("rejects")
    )
    return publishing.build_delivery_receipts(sink.read(spark), "request_id")


def message_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and load valid requests, then look up each message id in the store."""
    run = RunContext(spark, data_dir, "end-to-end")
    requests = run.tables.landed("message_requests")
    log = _create_message_log(run)
    rejects_path = run.path("rejects")
    store = InsertOnlyStore(run.path("store"))
    store.seed(run.tables.table("message_store"))
    await_queries(
        ingest.ingest_and_store(
            spark, requests, log, rejects_path, store.path, run.checkpoint
        )
    )
    published = decode_avro_log(log.read(spark), MESSAGE, Registry.of(MESSAGE))
    return messages.verify_stored_messages(published, store.messages.read(spark))


def client_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request rejection rates per client to detect broken client releases."""
    requests = Catalog(spark, data_dir).table("message_requests")
    return messages.rejection_rates(validation.validate_messages(requests))


def lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted requests whose message is missing from the message log."""
    catalog = Catalog(spark, data_dir)
    accepted = validation.get_accepted_messages(catalog.table("message_requests"))
    return messages.lost_messages(accepted, catalog.records("message_log"))


def request_publish_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid requests to messages by id within -1 to 10 minutes and return publish latencies."""
    run = RunContext(spark, data_dir, "publish-delays")
    requests = run.tables.landed("message_requests")
    log = run.tables.log("message_log")
    table_path = run.path("matches")
    await_queries(
        match_requests(
            spark, requests, log, run.tables.registry, table_path, run.checkpoint
        )
    )
    return matches_table(table_path).read(spark)


def _create_message_log(run: RunContext) -> ParquetLog:
    return run.new_log(MESSAGE_TOPIC, extra_columns=("request_id BIGINT",))

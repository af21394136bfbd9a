"""Queries that load the message log into stores and send it to endpoints."""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import messages, sketches
from logloom.operators.dedup import first_people
from logloom.plans.run import RunContext
from logloom.schemas import MESSAGE
from logloom.sinks.endpoints import function_endpoint, dry_run_endpoint
from logloom.sinks.journal import DeliveryJournal
from logloom.sinks.message_store import (
    SEED,
    InsertOnlyStore,
    message_upsert_table,
    message_history_table,
)
from logloom.sources.catalog import Catalog
from logloom.streaming import delivery, loading
from logloom.streaming.correlating import sessions_table, track_conversations
from logloom.streaming.crash_drill import run_crash_drill
from logloom.streaming.runner import await_queries


def materialize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every logged message to a table, including duplicates, and return its rows."""
    run = RunContext(spark, data_dir, "message-list")
    store_path = run.path("messages")
    await_queries(
        loading.append_messages(
            spark, run.avro_source("message_log"), store_path, run.checkpoint
        )
    )
    return message_history_table(store_path).read(spark).drop("route")


def insert_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the store after inserting the first logged message for each new id."""
    run = RunContext(spark, data_dir, "insert-new")
    source = run.avro_source("message_log")
    store = _copy_message_store(run)
    await_queries(
        loading.insert_new_messages(spark, source, store.path, run.checkpoint)
    )
    return store.messages.read(spark).select(*MESSAGE.columns, "origin")


def insert_until_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each partition until its first conflict and return the outcome of each insert attempt."""
    run = RunContext(spark, data_dir, "insert-until-conflict")
    source = run.avro_source("message_log")
    store = _copy_message_store(run)
    await_queries(
        loading.insert_until_conflict(spark, source, store.path, run.checkpoint)
    )
    return store.attempts(spark)


def upsert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log's upserts and deletes to a copy of the store and label rows by change type."""
    run = RunContext(spark, data_dir, "upsert")
    original = run.tables.table("message_store")
    store = message_upsert_table(run.path("store"))
    store.merge(original, SEED)
    source = run.avro_source("message_log")
    await_queries(loading.upsert_messages(spark, source, store.path, run.checkpoint))
    return messages.with_change_kind(
        store.read(spark).select(*MESSAGE.columns), original
    )


def message_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged ids that an insert-only store would reject and flag any resulting data loss."""
    catalog = Catalog(spark, data_dir)
    return messages.message_conflicts(
        catalog.records("message_log"), catalog.table("message_store")
    )


def stored_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of stored ids and test each logged id for possible membership."""
    run = RunContext(spark, data_dir, "id-filter")
    sketches.save_bloom_filter(
        run.tables.table("message_store"), "msg_id", run.path("filter")
    )
    return sketches.probe_bloom_filter(
        run.tables.records("message_log"), "msg_id", run.path("filter")
    )


def post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the log to a dry-run endpoint that rejects already stored ids and return the calls."""
    run = RunContext(spark, data_dir, "post")
    endpoint = dry_run_endpoint(run.tables.table("message_store"))
    source = run.tables.log("message_log")
    registry = run.tables.registry
    journal_path = run.path("journal")
    await_queries(
        delivery.post_messages(
            spark, source, registry, endpoint, journal_path, run.checkpoint
        )
    )
    return DeliveryJournal(journal_path).calls(spark).drop("possible_repeat")


def post_redelivery_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per message when the delivery job crashes mid-batch and is restarted.

    The endpoint accepts all requests. Undecodable records are skipped and reported with their error.
    The wave size is chosen so that the largest partition spans several delivery waves.
    """
    run = RunContext(spark, data_dir, "crash-drill")
    source = run.tables.log("message_log")
    partition_sizes = source.read(spark).groupBy("partition_no").count()
    target_wave_size = partition_sizes.agg(
        F.expr("coalesce(ceil(max(count) / 4), 1)")
    ).first()[0]
    endpoint = function_endpoint(lambda request: HTTPStatus.CREATED.value)
    wave_size = min(target_wave_size, delivery.WAVE_SIZE)
    return run_crash_drill(
        spark, source, run.tables.registry, endpoint, run.folder, wave_size
    )


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich logged messages with sender and recipient names from the deduplicated person log."""
    catalog = Catalog(spark, data_dir)
    people = first_people(catalog.decoded("person_log"))
    return messages.enrich_messages(catalog.records("message_log"), people)


def conversation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the message stream per pair of parties, using a 30-minute inactivity gap."""
    run = RunContext(spark, data_dir, "conversations")
    table_path = run.path("sessions")
    await_queries(
        track_conversations(
            spark, run.avro_source("message_log"), table_path, run.checkpoint
        )
    )
    return sessions_table(table_path).read(spark)


def _copy_message_store(run: RunContext) -> InsertOnlyStore:
    store = InsertOnlyStore(run.path("store"))
    store.seed(run.tables.table("message_store"))
    return store

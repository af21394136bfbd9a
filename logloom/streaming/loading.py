"""Jobs that load a message log into a store. They differ in how they handle duplicate ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.avro_logs import (
    DECODABLE,
    TOMBSTONE,
    UNDECODABLE,
    decode_avro_log,
)
from logloom.operators.joins import lookup_join, prefilter_by_batch_keys
from logloom.operators.messages import first_conflicts, latest_changes
from logloom.operators.ordered import first_per_key
from logloom.schemas import MESSAGE, POSITION_COLUMNS
from logloom.sinks.message_store import (
    InsertOnlyStore,
    message_upsert_table,
    message_history_table,
)
from logloom.sinks.outputs import to_table, to_writer
from logloom.sinks.quarantine import Quarantine
from logloom.sources.avro_source import AvroSource
from logloom.sources.registry import Registry
from logloom.streaming.decoding import start_decoding
from logloom.streaming.runner import raise_if_halted

_MESSAGE_COLUMNS = (*POSITION_COLUMNS, *MESSAGE.columns)


def append_messages(
    spark: SparkSession,
    source: AvroSource,
    store: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every message to a table without deduplicating by id. Record keys are ignored."""
    output = to_table(message_history_table(store), DECODABLE, route="'direct'")
    return start_decoding(
        spark, source, MESSAGE, [output], checkpoint, interval, in_order=False
    )


def recover_messages(
    spark: SparkSession, quarantine: str, registry: Registry, store: str
) -> None:
    """Move quarantined messages that are now decodable into the ``append_messages`` table.

    Recovery does not need the source log and is idempotent, but must not run while the table is
    being written to. Each run first completes any interrupted run, so each message is stored once.
    """
    quarantine_store, registry = Quarantine(quarantine), registry.current(spark)

    def append_last_released() -> None:
        if token := quarantine_store.reviews.last_token(spark):
            messages = decode_avro_log(
                quarantine_store.last_released(spark), MESSAGE, registry
            )
            decodable_check = F.assert_true(
                F.expr(DECODABLE), "a released record's schema is gone"
            )
            recovered = messages.filter(decodable_check.isNull()).withColumn(
                "route", F.lit("recovered")
            )
            message_history_table(store).append(recovered, token)

    append_last_released()
    quarantine_store.review(spark, MESSAGE, registry)
    append_last_released()


def insert_new_messages(
    spark: SparkSession,
    source: AvroSource,
    store: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert the first message per new id and store duplicates separately, so replays are safe."""
    target = InsertOnlyStore(store)

    def write_batch(messages: DataFrame, token: str) -> None:
        stored_ids = prefilter_by_batch_keys(
            target.messages.read(spark).select("msg_id"), messages, ["msg_id"]
        )
        first_per_id = first_per_key(
            messages.select("msg_id", *POSITION_COLUMNS), ["msg_id"], POSITION_COLUMNS
        )
        new_positions = first_per_id.join(stored_ids, "msg_id", "left_anti").selectExpr(
            *POSITION_COLUMNS, "true AS is_new"
        )
        target.load(
            messages.join(new_positions, list(POSITION_COLUMNS), "left"),
            "is_new IS NOT NULL",
            token,
        )

    output = to_writer(write_batch, _MESSAGE_COLUMNS, DECODABLE)
    return start_decoding(spark, source, MESSAGE, [output], checkpoint, interval)


def insert_until_conflict(
    spark: SparkSession,
    source: AvroSource,
    store: str,
    checkpoint: str,
    interval: str | None = None,
    fail_on_halt: bool = False,
) -> StreamingQuery:
    """Insert each partition's messages up to its first duplicate id or undecodable record.

    That partition then stays halted and is recorded in the store's failures, while the others
    continue. With ``fail_on_halt``, the job fails after completing that batch and on every restart.
    An id is a duplicate if it is already stored or occurred earlier in the log, even past a halt.
    """
    target = InsertOnlyStore(store)

    def write_batch(decoded: DataFrame, token: str) -> None:
        # Persist halt offsets first and derive the other writes from them, so that a replayed batch
        # does not conflict with its own rows.
        conflicts = first_conflicts(
            decoded,
            prefilter_by_batch_keys(target.taken_ids(spark), decoded, ["msg_id"]),
        )
        conflicts = conflicts.join(target.halts(spark), "partition_no", "left")
        before_halt = "halt IS NULL OR offset_no < halt"
        target.failures.append(conflicts.filter(before_halt), token)

        messages = decoded.filter(DECODABLE)
        messages = lookup_join(
            messages, target.halts(spark), ["partition_no"], "left", POSITION_COLUMNS
        )
        target.load(messages, before_halt, token)
        if fail_on_halt and not target.halts(spark).isEmpty():
            raise_if_halted(target.failures.read(spark))

    output = to_writer(write_batch, [*_MESSAGE_COLUMNS, "verdict"], f"NOT {TOMBSTONE}")
    return start_decoding(spark, source, MESSAGE, [output], checkpoint, interval)


def upsert_messages(
    spark: SparkSession,
    source: AvroSource,
    store: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a log into a store, upserting messages by id and deleting rows by tombstone key.

    The change with the highest log position takes precedence, regardless of its batch.
    """

    def write_batch(decoded: DataFrame, token: str) -> None:
        message_upsert_table(store).merge(latest_changes(decoded), token)

    columns = [*_MESSAGE_COLUMNS, "key_text", "verdict"]
    output = to_writer(write_batch, columns, f"NOT {UNDECODABLE}")
    return start_decoding(
        spark, source, MESSAGE, [output], checkpoint, interval, in_order=False
    )

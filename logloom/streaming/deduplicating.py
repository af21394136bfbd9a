"""Jobs that deduplicate person records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.times import DAY
from logloom.operators.avro_logs import encode_avro_log
from logloom.operators.dedup import dedup_first
from logloom.operators.expiry import dedup_with_expiry
from logloom.operators.records import KEY_MATCHES_ID, key_by_id, upper_fields
from logloom.schemas import PERSON, POSITION_COLUMNS
from logloom.sinks.outputs import to_writer
from logloom.sinks.tables import KeyedTable
from logloom.sources.avro_source import AvroSource
from logloom.sources.logs import Log
from logloom.streaming.decoding import start_decoding
from logloom.streaming.runner import BatchWriter
from logloom.streaming.state import people_store, store_location
from logloom.workspace import Scratch

_PERSON_RECORD = (*PERSON.columns, *POSITION_COLUMNS, "created_at")


def dedup_people(
    spark: SparkSession,
    source: AvroSource,
    sink: Log,
    checkpoint: str,
    store: str = "people",
    interval: str | None = None,
) -> StreamingQuery:
    """Emit the first correctly keyed record for each id and store it with no expiry."""

    def write_batch(people: DataFrame, token: str) -> None:
        sink.append(encode_avro_log(key_by_id(people, PERSON), PERSON), token)

    return _start_person_deduplication(
        spark, source, write_batch, checkpoint, store, interval
    )


def people_per_name_table(path: str) -> KeyedTable:
    """Return the table of distinct person counts by uppercased name."""
    return KeyedTable(path, "person_name STRING, people BIGINT", ("person_name",))


def count_distinct_people(
    spark: SparkSession,
    source: AvroSource,
    table: str,
    checkpoint: str,
    store: str = "people",
    interval: str | None = None,
) -> StreamingQuery:
    """Count distinct person ids by the uppercased name in each id's first record."""
    totals = people_per_name_table(table)

    def write_batch(people: DataFrame, token: str) -> None:
        batch_counts = (
            upper_fields(people)
            .groupBy("person_name")
            .agg(F.count("*").alias("people"))
        )
        names = batch_counts.select("person_name")
        stored_counts = totals.read(spark, names).join(
            names, "person_name", "left_semi"
        )
        grouped = batch_counts.unionByName(stored_counts).groupBy("person_name")
        totals.merge(grouped.agg(F.sum("people").alias("people")), token)

    return _start_person_deduplication(
        spark, source, write_batch, checkpoint, store, interval
    )


def throttle_people(
    spark: SparkSession,
    source: AvroSource,
    sink: Log,
    checkpoint: str,
    wait: timedelta = DAY,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit a correctly keyed record only if created ``wait`` after its id's last emitted record."""
    last_emitted_table = KeyedTable(
        f"{checkpoint}/last_passed",
        "key_text STRING, created_at TIMESTAMP",
        ("key_text",),
    )

    def write_batch(people: DataFrame, token: str) -> None:
        people = key_by_id(people, PERSON)
        stored_timestamps = last_emitted_table.read(spark, people.select("key_text"))
        with Scratch(spark) as scratch:
            deduplicated = scratch.keep(
                dedup_with_expiry(people, wait, scratch, stored_timestamps)
            )
            sink.append(encode_avro_log(deduplicated, PERSON), token)
            # Update the state last, so an interrupted batch is replayed against its original state.
            latest_timestamps = deduplicated.groupBy("key_text").agg(
                F.max("created_at").alias("created_at")
            )
            last_emitted_table.merge(latest_timestamps, token)

    output = to_writer(write_batch, _PERSON_RECORD, KEY_MATCHES_ID)
    return start_decoding(
        spark, source, PERSON, [output], f"{checkpoint}/progress", interval
    )


def _start_person_deduplication(
    spark: SparkSession,
    source: AvroSource,
    write_new_people: BatchWriter,
    checkpoint: str,
    store: str,
    interval: str | None,
) -> StreamingQuery:
    """Store the first record of each unseen id and pass those records to ``write_new_people``.

    The result depends only on log positions and the store. A replay reads its records back from the
    store and emits the same output.
    """
    state_table = people_store(checkpoint, store)

    def write_batch(people: DataFrame, token: str) -> None:
        stored_people = state_table.read(spark, people.select("person_id"))
        new_people = dedup_first(people, ["person_id"]).join(
            stored_people, "person_id", "left_anti"
        )
        write_new_people(
            state_table.changes.read(
                people.sparkSession, [state_table.merge(new_people, token)]
            ),
            token,
        )

    output = to_writer(write_batch, _PERSON_RECORD, KEY_MATCHES_ID)
    checkpoint_location = store_location(checkpoint, store)
    return start_decoding(
        spark, source, PERSON, [output], checkpoint_location, interval, widened=True
    )

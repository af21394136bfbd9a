"""Jobs that maintain cumulative record counts per key.

Partial aggregation reduces a hot key to one count per task before it reaches the store. Plain
totals over a string log use Spark's state store. Jobs that publish every count, or that decode each
batch with the latest registered schemas, merge each batch into a totals table instead.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.batch.rewriting import restore_counts, restored_counts_table
from logloom.functions.times import filter_to_batch_time_range, utc_hour
from logloom.operators.avro_logs import DECODABLE
from logloom.operators.counts import count_by_key, explode_count_runs
from logloom.operators.formats import decode_string_log, encode_count_log
from logloom.operators.publishing import assign_offsets, with_partition
from logloom.operators.records import key_by_anagram
from logloom.operators.sketches import count_min_sketch
from logloom.schemas import PERSON, POSITION_COLUMNS
from logloom.sinks.outputs import Output, to_writer
from logloom.sinks.tables import KeyedTable
from logloom.sources.avro_source import AvroSource
from logloom.sources.logs import Log
from logloom.streaming.decoding import start_decoding
from logloom.streaming.runner import BatchWriter, start_with_materialized_batches
from logloom.streaming.state import count_store, store_location
from logloom.workspace import SEQUENCE_COLUMN

# "each" publishes one update per record, "latest" one per key that changed in a batch.
EmitMode = Literal["each", "latest"]

_RESTORED = "restored"


def count_anagrams(
    spark: SparkSession,
    source: Log,
    sink: Log,
    checkpoint: str,
    store: str = "anagrams",
    emit: EmitMode = "each",
    interval: str | None = None,
) -> StreamingQuery:
    """Count the values of a string log by anagram key and publish the running counts."""
    keys = key_by_anagram(decode_string_log(source.stream(spark))).select("key_text")
    write_batch = _make_count_publisher(count_store(checkpoint, store), sink, emit)
    return start_with_materialized_batches(
        keys, write_batch, store_location(checkpoint, store), interval
    )


def count_names(
    spark: SparkSession,
    source: AvroSource,
    sink: Log,
    checkpoint: str,
    store: str = "names",
    emit: EmitMode = "each",
    interval: str | None = None,
) -> StreamingQuery:
    """Count the person records of an Avro log by name and publish the running counts."""
    output = _name_keys_output(
        _make_count_publisher(count_store(checkpoint, store), sink, emit)
    )
    return _start_counting(
        spark, source, output, store_location(checkpoint, store), interval
    )


def _make_count_publisher(store: KeyedTable, sink: Log, emit: EmitMode) -> BatchWriter:
    """Return a writer that adds a batch's key counts to the store and publishes the new counts.

    For a key that occurs n times, the running counts are the n integers ending at its new total, so
    no per-key sort is needed. A replay reads its totals from the store and publishes the same
    updates.
    """
    if emit not in ("each", "latest"):
        raise ValueError(f"emit must be 'each' or 'latest', not {emit!r}")

    def write_batch(keys: DataFrame, token: str) -> None:
        spark = keys.sparkSession
        stored_counts = store.read(spark, keys).selectExpr(
            "key_text", "total AS before"
        )
        count_runs = (
            count_by_key(keys)
            .join(stored_counts, "key_text", "left")
            .selectExpr(
                "key_text",
                "total + coalesce(before, 0) AS total",
                f"{'total' if emit == 'each' else '1L'} AS updates",
                f"monotonically_increasing_id() AS {SEQUENCE_COLUMN}",
            )
        )
        count_runs = store.changes.read(
            spark, [store.merge(with_partition(count_runs, sink), token)]
        )
        runs_with_offsets = assign_offsets(
            count_runs, sink, [SEQUENCE_COLUMN], size=F.col("updates")
        )
        n_updates = count_runs.agg(F.sum("updates")).first()[0] or 0
        records = encode_count_log(explode_count_runs(runs_with_offsets, n_updates))
        sink.append(records.withColumn("created_at", F.current_timestamp()), token)

    return write_batch


def anagram_totals_table(path: str) -> KeyedTable:
    """Return the table holding each anagram key's total and the position of its last record."""
    schema = "anagram_key STRING, total BIGINT, partition_no BIGINT, offset_no BIGINT"
    return KeyedTable(path, schema, ("anagram_key",))


def total_anagrams(
    spark: SparkSession,
    source: Log,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of anagram totals by upserting the totals that change in each batch."""
    totals = (
        key_by_anagram(decode_string_log(source.stream(spark)))
        .groupBy(F.col("key_text").alias("anagram_key"))
        .agg(
            F.count("*").alias("total"),
            F.max(F.struct(*POSITION_COLUMNS)).alias("last"),
        )
        .select("anagram_key", "total", "last.*")
    )
    return start_with_materialized_batches(
        totals, anagram_totals_table(table).merge, checkpoint, interval
    )


def hourly_names_table(path: str) -> KeyedTable:
    """Return the table of record counts by creation hour and name."""
    schema = "hour_start TIMESTAMP, person_name STRING, records BIGINT"
    return KeyedTable(path, schema, ("hour_start", "person_name"))


def count_names_hourly(
    spark: SparkSession,
    source: AvroSource,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly counts per name. With no watermark, late records always update their hour."""
    totals = hourly_names_table(table)

    def write_batch(people: DataFrame, token: str) -> None:
        keys = people.select(utc_hour("created_at").alias("hour_start"), "person_name")
        counts = keys.groupBy(*totals.key).agg(F.count("*").alias("records"))
        stored_counts = filter_to_batch_time_range(
            totals.read(keys.sparkSession, keys), keys, "hour_start"
        )
        totals.merge(_add_stored_counts(counts, "records", stored_counts), token)

    valid_condition = f"{DECODABLE} AND created_at IS NOT NULL"
    output = to_writer(write_batch, ["created_at", "person_name"], valid_condition)
    return _start_counting(spark, source, output, checkpoint, interval)


def name_sketch_table(path: str) -> KeyedTable:
    """Return the table of count-min sketch cells used by ``operators.sketches.estimate_counts``."""
    return KeyedTable(path, "cell_no BIGINT, total BIGINT", ("cell_no",))


def sketch_names(
    spark: SparkSession,
    source: AvroSource,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain approximate name counts in a fixed-size count-min sketch."""
    sketch = name_sketch_table(table)

    def write_batch(keys: DataFrame, token: str) -> None:
        sketch.merge(
            _add_stored_counts(
                count_min_sketch(keys), "total", sketch.read(keys.sparkSession)
            ),
            token,
        )

    return _start_counting(
        spark, source, _name_keys_output(write_batch), checkpoint, interval
    )


def resumed_names_table(path: str) -> KeyedTable:
    """Return the table of restored and new counts per name, with their sum (null on overflow)."""
    schema = (
        "person_name STRING, restored_count BIGINT, new_records BIGINT, total BIGINT"
    )
    return KeyedTable(path, schema, ("person_name",))


def resume_name_counts(
    spark: SparkSession,
    changelog: Log,
    source: AvroSource,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Restore a previous deployment's counts from its changelog once, then resume counting."""
    totals = resumed_names_table(table)
    restore_counts(spark, changelog, f"{table}/{_RESTORED}", token=_RESTORED)
    restored_counts = restored_counts_table(f"{table}/{_RESTORED}").read(spark)

    def upsert_totals(counts: DataFrame, token: str) -> None:
        total = F.try_add("restored_count", "new_records")
        totals.merge(
            counts.fillna({"restored_count": 0}).withColumn("total", total), token
        )

    def write_batch(keys: DataFrame, token: str) -> None:
        counts = count_by_key(keys).toDF("person_name", "new_records")
        stored_counts = totals.read(keys.sparkSession, keys.toDF("person_name"))
        upsert_totals(_add_stored_counts(counts, "new_records", stored_counts), token)

    seed_exprs = (
        "key_text AS person_name",
        "count_value AS restored_count",
        "0L AS new_records",
    )
    upsert_totals(restored_counts.selectExpr(*seed_exprs), _RESTORED)
    return _start_counting(
        spark, source, _name_keys_output(write_batch), checkpoint, interval
    )


def _add_stored_counts(
    counts: DataFrame, count_column: str, stored_counts: DataFrame
) -> DataFrame:
    """Add the stored counts to a batch's counts by key, retaining the other stored columns."""
    join_keys = [name for name in counts.columns if name != count_column]
    joined = counts.join(
        stored_counts.withColumnRenamed(count_column, "before"), join_keys, "left"
    )
    return joined.withColumn(
        count_column, F.col(count_column) + F.coalesce("before", F.lit(0))
    ).drop("before")


def _name_keys_output(write_batch: BatchWriter) -> Output:
    return to_writer(write_batch, ["key_text"], DECODABLE, key_text="person_name")


def _start_counting(
    spark: SparkSession,
    source: AvroSource,
    output: Output,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a counting job using the source's own batches, since counts are order-independent."""
    return start_decoding(
        spark,
        source,
        PERSON,
        [output],
        checkpoint,
        interval,
        in_order=False,
        widened=True,
    )

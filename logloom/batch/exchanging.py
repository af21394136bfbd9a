"""Batch jobs that import and export tables as logs or JSON."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.avro_logs import encode_avro_log
from logloom.operators.formats import messages_to_json
from logloom.operators.ordered import first_per_key
from logloom.operators.publishing import publish_records
from logloom.operators.records import key_by_id
from logloom.operators.validation import (
    ACCEPTED_CONDITION,
    REJECTED_CONDITION,
    explode_dump_entries,
    first_missing_field,
    require_complete,
)
from logloom.schemas import MESSAGE_SCHEMA, RecordType
from logloom.session import run_concurrently
from logloom.sinks.tables import AppendTable
from logloom.sources.logs import Log
from logloom.workspace import Scratch


def incomplete_records_table(path: str, record: RecordType) -> AppendTable:
    """Return the table of rows :func:`publish_table` rejects, with the first ``missing_field``."""
    fields_ddl = ", ".join(f"{field.column} {field.kind}" for field in record.fields)
    return AppendTable(path, f"{fields_ddl}, missing_field STRING")


def publish_table(
    spark: SparkSession,
    rows: DataFrame,
    record: RecordType,
    sink: Log,
    incomplete: str,
    strict: bool = False,
    token: str | None = None,
) -> None:
    """Publish a table as Avro records keyed by id.

    Rows with a null field are written to the table at ``incomplete``. With ``strict``, they instead
    fail the job before anything is published.
    """

    def publish(complete_df: DataFrame) -> None:
        encoded_df = encode_avro_log(key_by_id(complete_df, record), record)
        publish_records(encoded_df.drop(*record.columns), sink, token=token)

    if strict:
        publish(require_complete(rows, record))
        return
    validated_df = rows.withColumn("missing_field", first_missing_field(record))
    rejected_df = validated_df.filter("missing_field IS NOT NULL")
    run_concurrently(
        spark,
        lambda: publish(rows.dropna(subset=record.columns)),
        lambda: incomplete_records_table(incomplete, record).append(rejected_df, token),
    )


def export_messages(spark: SparkSession, store: DataFrame, folder: str) -> None:
    """Export all messages to a new directory as UTF-8 JSON Lines, including null fields."""
    messages_to_json(store).select("body").write.text(folder, lineSep="\n")


def load_dumps(
    spark: SparkSession,
    dumps: DataFrame,
    store: str,
    unusable: str,
    token: str | None = None,
) -> DataFrame:
    """Load messages from JSON dumps into a new store table and return it.

    Messages are deduplicated by id, keeping the first entry from the lowest ``dump_id``. Invalid
    entries are written to ``unusable`` with a rejection reason. Duplicate dumps are loaded once.
    """
    lineage_ddl = (
        f"dump_id {dumps.schema['dump_id'].dataType.simpleString()}, entry_no INT"
    )
    store_table = AppendTable(store, f"{MESSAGE_SCHEMA}, {lineage_ddl}")
    rejects_table = AppendTable(
        unusable, f"{lineage_ddl}, reason STRING, {MESSAGE_SCHEMA}"
    )
    with Scratch(spark) as scratch:
        entries_df = scratch.keep(explode_dump_entries(dumps))
        deduped_df = first_per_key(
            entries_df.filter(ACCEPTED_CONDITION), ["msg_id"], ["dump_id", "entry_no"]
        )
        run_concurrently(
            spark,
            lambda: store_table.create(deduped_df, token),
            lambda: rejects_table.create(
                entries_df.filter(REJECTED_CONDITION).distinct(), token
            ),
        )
    return store_table.read(spark)

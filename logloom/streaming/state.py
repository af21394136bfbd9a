"""Named state stores for the counting and deduplication jobs. Reads never modify a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.schemas import PERSON
from logloom.sinks.tables import KeyedTable
from logloom.sources import files
from logloom.workspace import SEQUENCE_COLUMN


def store_location(checkpoint: str, store: str) -> str:
    """Return the path that holds a state store and the corresponding stream progress."""
    return f"{checkpoint}/{store}"


def count_store(checkpoint: str, store: str) -> KeyedTable:
    """Return the table of each key's ``total``.

    It also records how many ``updates`` the key's last batch published, and at which position.
    """
    publish_fields = f"updates BIGINT, partition_no BIGINT, {SEQUENCE_COLUMN} BIGINT"
    schema = f"key_text STRING, total BIGINT, {publish_fields}"
    return KeyedTable(
        f"{store_location(checkpoint, store)}/counts", schema, ("key_text",)
    )


def people_store(checkpoint: str, store: str) -> KeyedTable:
    """Return the table that holds the full first record for each person id."""
    schema = (
        "person_id STRING, person_name STRING, lastname STRING, "
        "partition_no BIGINT, offset_no BIGINT, created_at TIMESTAMP"
    )
    return KeyedTable(
        f"{store_location(checkpoint, store)}/people", schema, ("person_id",)
    )


def read_stored_counts(spark: SparkSession, checkpoint: str, store: str) -> DataFrame:
    """Read the ``key_text`` and ``total`` of each key in a counting job's state store."""
    _require_store(spark, checkpoint, store)
    return count_store(checkpoint, store).read(spark).select("key_text", "total")


def read_stored_people(spark: SparkSession, checkpoint: str, store: str) -> DataFrame:
    """Read the person record that the deduplication job retained for each id."""
    _require_store(spark, checkpoint, store)
    return people_store(checkpoint, store).read(spark).select(*PERSON.columns)


def state_size(spark: SparkSession, checkpoint: str, store: str) -> DataFrame:
    """Return one row with the exact number of ``entries`` in a count or people store."""
    count_keys = read_stored_counts(spark, checkpoint, store).select("key_text")
    person_ids = read_stored_people(spark, checkpoint, store).select("person_id")
    return count_keys.union(person_ids).agg(F.count("*").alias("entries"))


def _require_store(spark: SparkSession, checkpoint: str, store: str) -> None:
    if not files.exists(spark, store_location(checkpoint, store)):
        raise FileNotFoundError(f"no store named {store} under {checkpoint}")

"""Deduplicates records, keeping the first per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.avro_logs import TOMBSTONE, UNDECODABLE
from logloom.operators.joins import lookup_join
from logloom.operators.ordered import first_per_key
from logloom.operators.records import KEY_MATCHES_ID, filter_key_matches_id
from logloom.schemas import PERSON, POSITION_COLUMNS


def dedup_first(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Returns the first row per key.

    Uses an aggregation because ``dropDuplicates`` keeps an arbitrary row.
    """
    return first_per_key(df, key_cols, order_cols)


def first_people(people: DataFrame) -> DataFrame:
    """Returns the first person record per id, ignoring records whose key does not match their id."""
    valid = filter_key_matches_id(people).select(
        *PERSON.columns, *POSITION_COLUMNS, "created_at"
    )
    return dedup_first(valid, ["person_id"])


def explain_drops(people: DataFrame) -> DataFrame:
    """Labels each record of a decoded person log with why :func:`first_people` keeps or drops it."""
    validated = people.selectExpr(
        *POSITION_COLUMNS,
        *PERSON.columns,
        f"""CASE
            WHEN {TOMBSTONE} THEN 'tombstone'
            WHEN {UNDECODABLE} THEN 'undecodable'
            WHEN key_text IS NULL THEN 'null_key'
            WHEN NOT {KEY_MATCHES_ID} THEN 'key_mismatch' END AS flaw""",
    )
    valid = validated.filter("flaw IS NULL").drop("flaw")
    first_records = dedup_first(valid, ["person_id"]).select(
        "person_id",
        F.struct(*POSITION_COLUMNS, "person_name", "lastname").alias("kept"),
    )
    return lookup_join(
        validated, first_records, ["person_id"], "left", POSITION_COLUMNS
    ).selectExpr(
        *POSITION_COLUMNS,
        "person_id",
        """CASE
            WHEN flaw IS NOT NULL THEN flaw
            WHEN partition_no = kept.partition_no AND offset_no = kept.offset_no THEN 'kept'
            WHEN person_name = kept.person_name AND lastname = kept.lastname THEN 'same_repeat'
            ELSE 'changed_repeat' END AS verdict""",
    )

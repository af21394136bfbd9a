"""Batch key lookups. Each request has a ``lookup_id`` and a lookup key in ``wanted``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.joins import lookup_join
from logloom.operators.ordered import first_per_key
from logloom.schemas import MESSAGE, POSITION_COLUMNS


def join_lookups(
    lookups: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join lookup requests to a table on its unique ``key``. Many requests may share a key."""
    keyed_df = table.withColumn("wanted", F.col(key))
    return lookup_join(lookups, keyed_df, ["wanted"], how, ["lookup_id"])


def lookup_message(store: DataFrame, msg_id: str) -> DataFrame:
    """Return the message with this id, if any. The filter is pushed down to the Parquet scan."""
    return store.filter(F.col("msg_id") == msg_id)


def lookup_messages(lookups: DataFrame, store: DataFrame) -> DataFrame:
    """Return each request's stored message with status 200, or nulls with status 404."""
    return join_lookups(lookups, store, "msg_id", "left").selectExpr(
        "lookup_id", "if(msg_id IS NULL, 404, 200) AS status_code", *MESSAGE.columns
    )


def find_first_by_value(lookups: DataFrame, records: DataFrame) -> DataFrame:
    """Return the position and key of the first record matching each requested value, if any."""
    non_null_df = records.filter("value_text IS NOT NULL").select(
        "value_text", *POSITION_COLUMNS, "key_text"
    )
    first_records = first_per_key(non_null_df, ["value_text"], POSITION_COLUMNS)
    return join_lookups(lookups, first_records, "value_text", "left").selectExpr(
        "lookup_id", "offset_no IS NOT NULL AS is_found", *POSITION_COLUMNS, "key_text"
    )

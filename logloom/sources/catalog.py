"""Landed tables used by the built-in queries, stored as ``<name>.parquet`` in one directory."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.avro_logs import DECODABLE, decode_avro_log
from logloom.operators.formats import decode_string_log
from logloom.schemas import (
    LOG_SCHEMA,
    MESSAGE,
    MESSAGE_SCHEMA,
    PERSON,
    REQUEST_SCHEMA,
    SUBSCRIBER,
)
from logloom.sources.landing import LandedTable
from logloom.sources.logs import ParquetLog
from logloom.sources.registry import Registry

LOGS = ("person_log", "text_log", "message_log", "subscriber_log", "count_log")
AVRO_LOGS = {"person_log": PERSON, "message_log": MESSAGE, "subscriber_log": SUBSCRIBER}

SCHEMAS = {
    **dict.fromkeys(LOGS, LOG_SCHEMA),
    "recent_message_log": LOG_SCHEMA,
    "schema_registry": "schema_id BIGINT, subject STRING, version_no INT, schema_json STRING",
    "message_requests": REQUEST_SCHEMA,
    "message_store": MESSAGE_SCHEMA,
    "store_dumps": "dump_id BIGINT, dump_json STRING",
    "subscribers": (
        "subscriber_id STRING, subscriber_name STRING, age INT, is_qa_automation BOOLEAN"
    ),
    "consumer_commits": (
        "commit_id BIGINT, group_name STRING, topic STRING, partition_no BIGINT, "
        "next_offset BIGINT, committed_at TIMESTAMP"
    ),
    "lookups": "lookup_id BIGINT, lookup_kind STRING, wanted STRING",
}


@dataclass(frozen=True)
class Catalog:
    """A catalog of the tables in one data directory."""

    spark: SparkSession
    folder: str

    def landed(self, name: str) -> LandedTable:
        return LandedTable(f"{self.folder}/{name}.parquet", SCHEMAS[name])

    def table(self, name: str) -> DataFrame:
        return self.landed(name).read(self.spark)

    def log(self, name: str) -> ParquetLog:
        return ParquetLog(self.landed(name).path)

    @cached_property
    def registry(self) -> Registry:
        return Registry.from_table(self.table("schema_registry"))

    def decoded(self, name: str) -> DataFrame:
        """Return every record of an Avro log with its ``verdict`` and decoded fields."""
        return decode_avro_log(self.table(name), AVRO_LOGS[name], self.registry)

    def records(self, name: str) -> DataFrame:
        """Return the decodable records of an Avro log."""
        return self.decoded(name).filter(DECODABLE)

    def texts(self) -> DataFrame:
        """Return every record of ``text_log`` with its key and value decoded as strings."""
        return decode_string_log(self.table("text_log"))

    def all_logs(self) -> DataFrame:
        """Return the union of all raw logs, with a ``log_name`` column identifying the source."""
        return union_with_label({name: self.table(name) for name in LOGS}, "log_name")

    def lookups(self, kind: str) -> DataFrame:
        """Return the distinct ``lookup_id`` and ``wanted`` pairs for lookups of the given kind."""
        lookups_df = self.table("lookups").filter(F.col("lookup_kind") == kind)
        return lookups_df.select("lookup_id", "wanted").distinct()


def union_with_label(dfs: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with each one's name."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)

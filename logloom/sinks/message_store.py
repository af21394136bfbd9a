"""The message stores that logs are loaded into."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS
from logloom.sinks.outputs import to_table, write_outputs
from logloom.sinks.summaries import update_incremental_summary
from logloom.sinks.tables import AppendTable, KeyedTable

# Commit token for a store's initial rows, which makes seeding idempotent.
SEED = "seed"

_POSITIONED_MESSAGE_SCHEMA = f"partition_no BIGINT, offset_no BIGINT, {MESSAGE_SCHEMA}"


def message_history_table(path: str) -> AppendTable:
    """Return the table of all messages, including duplicates.

    Each row has its position and its ``route`` (direct or recovered).
    """
    return AppendTable(path, f"{_POSITIONED_MESSAGE_SCHEMA}, route STRING")


def message_upsert_table(path: str) -> KeyedTable:
    """Return a table keyed by message id, where a higher position updates or deletes the row."""
    return KeyedTable(
        path, _POSITIONED_MESSAGE_SCHEMA, ("msg_id",), version=POSITION_COLUMNS
    )


@dataclass(frozen=True)
class InsertOnlyStore:
    """A store with one immutable message per id, plus an audit trail of its loads."""

    path: str

    @property
    def messages(self) -> AppendTable:
        """Stored messages. ``origin`` is 'store' if seeded, or 'log' (with position) if loaded."""
        return AppendTable(
            f"{self.path}/messages", f"{_POSITIONED_MESSAGE_SCHEMA}, origin STRING"
        )

    @property
    def skipped(self) -> AppendTable:
        """Messages from the log that were not inserted."""
        return AppendTable(f"{self.path}/skipped", _POSITIONED_MESSAGE_SCHEMA)

    @property
    def failures(self) -> AppendTable:
        """The position at which each halted partition stopped, and the ``cause``."""
        schema = "partition_no BIGINT, offset_no BIGINT, cause STRING"
        return AppendTable(f"{self.path}/failures", schema)

    def seed(self, messages_df: DataFrame) -> None:
        """Write the store's initial rows, which must have unique ids."""
        self.messages.append(messages_df.withColumn("origin", F.lit("store")), SEED)

    def load(self, messages_df: DataFrame, insert_condition: str, token: str) -> None:
        """Insert messages matching ``insert_condition``, after writing the rest to ``skipped``."""
        if self.messages.commit_of(messages_df.sparkSession, token) is not None:
            return
        outputs = [
            to_table(self.skipped, f"NOT ({insert_condition})"),
            to_table(self.messages, insert_condition, origin="'log'"),
        ]
        write_outputs(messages_df, outputs, token)

    def halts(self, spark: SparkSession) -> DataFrame:
        """Return each halted partition with its lowest failed offset as ``halt``."""

        def merge_halts(summary_df: DataFrame, new_df: DataFrame) -> DataFrame:
            halts_df = summary_df.union(new_df.select(*POSITION_COLUMNS))
            return halts_df.groupBy("partition_no").agg(F.min("halt").alias("halt"))

        schema = "partition_no BIGINT, halt BIGINT"
        return update_incremental_summary(
            spark, self.failures, "halts", schema, merge_halts
        )

    def taken_ids(self, spark: SparkSession) -> DataFrame:
        """Return the ids seen so far, each with the halt ``cause`` to report for a duplicate."""
        skipped_df = self.skipped.read(spark)
        seen_df = self.messages.read(spark).unionByName(
            skipped_df, allowMissingColumns=True
        )
        return seen_df.selectExpr(
            "msg_id", "if(origin = 'store', 'stored_id', 'repeated_id') AS cause"
        )

    def attempts(self, spark: SparkSession) -> DataFrame:
        """Return the insert attempts of a halt-on-failure load, each with its ``outcome``."""
        loaded_df = self.messages.read(spark).filter("origin = 'log'").drop("origin")
        failed_df = self.failures.read(spark).join(
            self.skipped.read(spark), ["partition_no", "offset_no"], "left"
        )
        inserted_df = loaded_df.withColumn("outcome", F.lit("inserted"))
        return failed_df.withColumnRenamed("cause", "outcome").unionByName(inserted_df)

"""A journal that tracks a delivery job's calls and progress."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logloom.operators.joins import prefilter_by_batch_keys
from logloom.schemas import LOG_SCHEMA, POSITION_COLUMNS
from logloom.sinks.summaries import update_incremental_summary
from logloom.sinks.tables import AppendTable

# Schema of the events emitted by a sending task.
OUTCOME_ARROW_SCHEMA = pa.schema(
    {
        "partition_no": pa.int64(),
        "offset_no": pa.int64(),
        "status_code": pa.int32(),
        "body": pa.string(),
        "possible_repeat": pa.bool_(),
        "cause": pa.string(),
        "event": pa.string(),
    }
)
OUTCOME_SCHEMA = from_arrow_schema(OUTCOME_ARROW_SCHEMA)

_PROGRESS_SCHEMA = (
    "partition_no BIGINT, next_offset BIGINT, doubtful_until BIGINT, stopped_run STRING"
)


@dataclass(frozen=True)
class DeliveryJournal:
    """A write-ahead journal for a delivery job.

    For each wave and partition, an ``announced`` event records the last offset about to be sent.
    One atomic write then adds each ``call``, each ``skipped`` undecodable record, and the offset
    that the partition ``reached`` or ``stopped`` at. An ``announced`` event with no outcome marks
    in-doubt calls, which may or may not have been sent.
    """

    path: str

    @property
    def events(self) -> AppendTable:
        schema = f"run STRING, wave STRING, {OUTCOME_SCHEMA.toDDL()}"
        return AppendTable(f"{self.path}/events", schema, partition_by=("event",))

    @property
    def backlog(self) -> AppendTable:
        """Raw records that could not be sent on arrival because their partition was stopped."""
        return AppendTable(f"{self.path}/backlog", LOG_SCHEMA)

    @property
    def late(self) -> AppendTable:
        """Raw records that arrived too late to be sent in order."""
        return AppendTable(f"{self.path}/late", LOG_SCHEMA)

    def record_outcomes(self, outcomes_df: DataFrame) -> None:
        self.events.append(outcomes_df)

    def calls(self, spark: SparkSession) -> DataFrame:
        calls_df = self.events.read(spark).where("event = 'call'")
        return calls_df.select(
            *POSITION_COLUMNS, "status_code", "body", "possible_repeat"
        )

    def failures(self, spark: SparkSession) -> DataFrame:
        """Return the position and cause of each partition stop, per job ``run``."""
        return (
            self.events.read(spark)
            .where("event = 'stopped'")
            .select("run", *POSITION_COLUMNS, "cause")
        )

    def skipped(self, spark: SparkSession) -> DataFrame:
        """Return the position and ``fault`` of each skipped undecodable record."""
        skipped_df = self.events.read(spark).where("event = 'skipped'")
        return skipped_df.selectExpr(*POSITION_COLUMNS, "cause AS fault")

    def unknown_among(self, df: DataFrame) -> DataFrame:
        """Return the records in ``df`` that were neither sent nor skipped."""
        handled_df = self.events.read(df.sparkSession).where(
            "event IN ('call', 'skipped')"
        )
        handled_df = prefilter_by_batch_keys(
            handled_df.select(*POSITION_COLUMNS), df, POSITION_COLUMNS
        )
        return df.join(handled_df, list(POSITION_COLUMNS), "left_anti")

    def progress(self, spark: SparkSession) -> DataFrame:
        """Return each partition's next offset, last in-doubt offset and last run that stopped it.

        A call is in doubt if it got no response, or if the job or a task was lost during its wave.
        Do not call this while a wave is in progress, as its calls would be marked in doubt.
        """
        return update_incremental_summary(
            spark, self.events, "progress", _PROGRESS_SCHEMA, _update_progress
        )

    def open_backlog(self, spark: SparkSession) -> range:
        """Return the range of backlog commits starting at the first with an unsent record."""
        if not (commit_count := self.backlog.commit_count(spark)):
            return range(0)
        progress = self.progress(spark)

        def filter_unsent(offsets_df: DataFrame) -> DataFrame:
            unsent_df = offsets_df.join(progress, "partition_no").where(
                "offset_no >= next_offset"
            )
            return unsent_df.select(*offsets_df.columns)

        def merge_offsets(summary_df: DataFrame, new_df: DataFrame) -> DataFrame:
            grouped = new_df.groupBy(F.col("commit").alias("commit_no"), "partition_no")
            return filter_unsent(summary_df.union(grouped.agg(F.max("offset_no"))))

        schema = "commit_no BIGINT, partition_no BIGINT, offset_no BIGINT"
        offsets_df = update_incremental_summary(
            spark, self.backlog, "ends", schema, merge_offsets
        )
        (start,) = (
            filter_unsent(offsets_df)
            .selectExpr(f"coalesce(min(commit_no), {commit_count})")
            .first()
        )
        return range(start, commit_count)


def _update_progress(progress: DataFrame, events: DataFrame) -> DataFrame:
    in_doubt_expr = """CASE
        WHEN next_offset IS NULL OR was_retried THEN announced
        WHEN cause = 'no_reply' THEN next_offset END AS doubtful_until"""
    stopped_run_expr = "if(cause IS NULL, NULL, run) AS stopped_run"
    waves_df = (
        events.where("event IN ('announced', 'reached', 'stopped')")
        .groupBy("partition_no", "run", "wave")
        .agg(
            F.expr("max(if(event = 'announced', offset_no, NULL)) AS announced"),
            F.expr("max(if(event != 'announced', offset_no, NULL)) AS next_offset"),
            F.bool_or("possible_repeat").alias("was_retried"),
            F.max("cause").alias("cause"),
            F.max("commit").alias("commit"),
        )
        .selectExpr(
            "partition_no", "next_offset", in_doubt_expr, stopped_run_expr, "commit"
        )
    )
    return (
        waves_df.unionByName(progress.withColumn("commit", F.lit(-1)))
        .groupBy("partition_no")
        .agg(
            F.max("next_offset").alias("next_offset"),
            F.max("doubtful_until").alias("doubtful_until"),
            F.max_by("stopped_run", "commit").alias("stopped_run"),
        )
    )

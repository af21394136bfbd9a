"""Simulate a delivery job's worst-case crash: after calls are made but before they are recorded."""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.schemas import POSITION_COLUMNS
from logloom.sinks.endpoints import Endpoint
from logloom.sinks.journal import DeliveryJournal
from logloom.sources.logs import Log
from logloom.sources.registry import Registry
from logloom.streaming.delivery import WAVE_SIZE, DeliveryRunner
from logloom.streaming.runner import await_queries


@dataclass(frozen=True)
class _CrashingJournal(DeliveryJournal):
    """A journal that records the first wave normally and injects a failure in the second.

    The second wave's outcomes are written to a separate journal that the job never reads.
    """

    @property
    def unrecorded(self) -> DeliveryJournal:
        return DeliveryJournal(f"{self.path}/unrecorded")

    def record_outcomes(self, outcomes: DataFrame) -> None:
        if self.calls(outcomes.sparkSession).isEmpty():
            super().record_outcomes(outcomes)
            return
        self.unrecorded.record_outcomes(outcomes)
        raise RuntimeError("crash drill: this failure is intended")


def run_crash_drill(
    spark: SparkSession,
    source: Log,
    registry: Registry,
    endpoint: Endpoint,
    work_dir: str,
    wave_size: int,
) -> DataFrame:
    """Deliver a log in waves of ``wave_size``, crash in the second wave, then restart normally.

    Return one row per record sent, with the number of calls the endpoint received (``calls_made``)
    and the ``status_code`` and ``possible_repeat`` that the job recorded. Every duplicate call is
    flagged as a possible repeat. Undecodable records are returned with zero calls and a ``fault``.
    """

    def run_delivery(journal: DeliveryJournal, calls_per_wave: int) -> None:
        runner = DeliveryRunner(
            endpoint, registry, journal, "skip_repeats", calls_per_wave, on_fault="skip"
        )
        await_queries(runner.start(spark, source, f"{work_dir}/checkpoint"))

    crashing_journal = _CrashingJournal(f"{work_dir}/journal")
    recovery_journal = DeliveryJournal(f"{work_dir}/journal")
    try:
        run_delivery(crashing_journal, wave_size)
    except StreamingQueryException:
        if not crashing_journal.unrecorded.events.commit_count(spark):
            raise
        run_delivery(recovery_journal, WAVE_SIZE)

    unrecorded_calls = crashing_journal.unrecorded.calls(spark).select(
        *POSITION_COLUMNS
    )
    return (
        recovery_journal.calls(spark)
        .unionByName(unrecorded_calls, allowMissingColumns=True)
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.count("*").alias("calls_made"),
            F.max("status_code").alias("status_code"),
            F.bool_or("possible_repeat").alias("possible_repeat"),
        )
        .unionByName(
            recovery_journal.skipped(spark).selectExpr("*", "0L AS calls_made"), True
        )
    )

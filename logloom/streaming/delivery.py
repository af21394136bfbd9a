"""Deliver a message log to an endpoint in order, stopping each partition at its first failure.

A call is made only after the previous one succeeds, so calls within a partition cannot run in
parallel. They are sent in waves instead: each wave covers a bounded offset range of every partition
and is journaled before the next starts. This limits both task size and the number of duplicate
calls after a crash.
"""

from dataclasses import dataclass, field
from functools import partial
from typing import Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.avro_logs import decode_avro_log
from logloom.operators.formats import messages_to_json
from logloom.operators.joins import lookup_join
from logloom.schemas import LOG_COLUMNS, MESSAGE, POSITION_COLUMNS
from logloom.sinks.endpoints import Endpoint
from logloom.sinks.journal import OUTCOME_SCHEMA, DeliveryJournal
from logloom.sinks.sending import CALL_COLUMNS, OnConflict, OnFault, send_calls
from logloom.sources.logs import Log
from logloom.sources.registry import Registry
from logloom.streaming.in_order import start_ordered_stream
from logloom.streaming.runner import raise_if_halted
from logloom.workspace import Scratch

# Target number of calls per partition in a wave. The actual number is always less than twice this.
WAVE_SIZE = 250_000

# Each partition gets its own sender task. Above this limit, partitions share tasks.
MAX_SENDERS = 10_000

# Action to take after journaling an unsent record behind its partition's committed offset.
OnLate = Literal["fail", "go_on"]


class LateRecordError(Exception):
    """A record arrived after higher offsets in its partition had been sent."""


@dataclass(frozen=True)
class DeliveryRunner:
    """One run of a delivery job."""

    endpoint: Endpoint
    registry: Registry
    journal: DeliveryJournal
    on_conflict: OnConflict = "stop"
    wave_size: int = WAVE_SIZE
    on_fault: OnFault = "stop"
    on_late: OnLate = "fail"
    fail_on_halt: bool = False
    run: str = field(default_factory=lambda: uuid4().hex)

    def start(
        self,
        spark: SparkSession,
        source: Log,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Resume stopped partitions from their failed records, then stream the log."""
        if backlog_commits := self.journal.open_backlog(spark):
            with Scratch(spark) as scratch:
                self._deliver(
                    self._marked(self.journal.backlog.read(spark, backlog_commits)),
                    scratch,
                )
            self._report_halts(spark)
        return start_ordered_stream(
            spark, source, self._write_batch, checkpoint, interval
        )

    def _write_batch(self, records: DataFrame, token: str) -> None:
        spark = records.sparkSession
        with Scratch(spark) as scratch:
            records = scratch.keep(
                self._marked(records.filter("rec_value IS NOT NULL"))
            )
            self._report_late(records.filter("is_passed"), token)
            self._deliver(records, scratch)
            if not self._stopped(spark).isEmpty():
                self.journal.backlog.append(
                    self._marked(records).filter("NOT is_passed"), token
                )
                self._report_halts(spark)

    def _marked(self, records: DataFrame) -> DataFrame:
        """Add delivery status flags to raw records based on their partition's progress."""
        progress = self.journal.progress(records.sparkSession)
        return lookup_join(
            records, progress, ["partition_no"], "left", POSITION_COLUMNS
        ).selectExpr(
            *LOG_COLUMNS,
            "coalesce(offset_no < next_offset, false) AS is_passed",
            f"stopped_run <=> '{self.run}' AS is_stopped",
            "coalesce(offset_no <= doubtful_until, false) AS possible_repeat",
        )

    def _stopped(self, spark: SparkSession) -> DataFrame:
        return self.journal.progress(spark).filter(F.col("stopped_run") == self.run)

    def _report_halts(self, spark: SparkSession) -> None:
        if self.fail_on_halt:
            raise_if_halted(
                self.journal.failures(spark).filter(F.col("run") == self.run)
            )

    def _report_late(self, late_candidates: DataFrame, token: str) -> None:
        """Journal late records and raise an error if ``on_late`` is ``"fail"``.

        Records behind the committed offset usually come from a replayed batch. Only those missing
        from the journal are late.
        """
        if late_candidates.isEmpty():
            return
        late_records = self.journal.unknown_among(late_candidates)
        if first_late := late_records.orderBy(*POSITION_COLUMNS).first():
            self.journal.late.append(late_records, token)
            if self.on_late == "fail":
                raise LateRecordError(
                    f"offset {first_late.offset_no} landed behind the mark of partition "
                    f"{first_late.partition_no}; such records are kept in {self.journal.late.path}"
                )

    def _deliver(self, flagged_records: DataFrame, scratch: Scratch) -> None:
        """Send pending records, skipping partitions that were stopped during this run."""
        spark = flagged_records.sparkSession
        pending = flagged_records.filter("NOT is_passed AND NOT is_stopped")
        pending = pending.withColumn(
            "stretch_no", F.expr(f"offset_no div {self.wave_size}")
        )
        schedule = scratch.keep(self._schedule(pending))
        n_waves, n_senders = schedule.selectExpr(
            "max(wave_no) + 1",
            f"least(max(partition_no) - min(partition_no) + 1, {MAX_SENDERS})",
        ).first()
        if not n_waves:
            return

        pending = lookup_join(
            pending, schedule, ["partition_no", "stretch_no"], "inner", POSITION_COLUMNS
        )
        calls = messages_to_json(
            decode_avro_log(pending, MESSAGE, self.registry.current(spark))
        )
        calls = self.endpoint.prepare(calls.select(*CALL_COLUMNS, "wave_no"))
        waves = scratch.keep(calls, "wave_no")
        for wave_no in range(n_waves):
            wave = waves.filter(F.col("wave_no") == wave_no)
            if wave_no:
                stopped_partitions = self._stopped(spark)
                wave = lookup_join(
                    wave,
                    stopped_partitions,
                    ["partition_no"],
                    "left_anti",
                    POSITION_COLUMNS,
                )
                if wave.isEmpty():
                    break
            self._send_wave(wave, n_senders)

    def _schedule(self, pending: DataFrame) -> DataFrame:
        """Assign a ``wave_no`` to each offset range. Sparse ranges share a wave."""
        cumulative_window = Window.partitionBy("partition_no").orderBy("stretch_no")
        return (
            pending.groupBy("partition_no", "stretch_no")
            .count()
            .withColumn(
                "earlier", F.sum("count").over(cumulative_window) - F.col("count")
            )
            .selectExpr(
                "partition_no", "stretch_no", f"earlier div {self.wave_size} AS wave_no"
            )
        )

    def _send_wave(self, calls: DataFrame, n_senders: int) -> None:
        """Append write-ahead entries to the journal, make the calls and record their outcomes."""
        id_columns = {"run": F.lit(self.run), "wave": F.lit(uuid4().hex)}
        max_offsets = calls.groupBy("partition_no").agg(
            F.max("offset_no").alias("offset_no")
        )
        self.journal.events.append(
            max_offsets.withColumns({**id_columns, "event": F.lit("announced")})
        )

        send_partition = partial(
            send_calls, self.endpoint.connect, self.on_conflict, self.on_fault
        )
        partitioned_calls = calls.repartitionById(
            n_senders, F.expr(f"int(pmod(partition_no, {n_senders}))")
        )
        outcomes = partitioned_calls.sortWithinPartitions(*POSITION_COLUMNS).mapInArrow(
            send_partition, OUTCOME_SCHEMA
        )
        self.journal.record_outcomes(outcomes.withColumns(id_columns))


def post_messages(
    spark: SparkSession,
    source: Log,
    registry: Registry,
    endpoint: Endpoint,
    journal: str,
    checkpoint: str,
    on_conflict: OnConflict = "stop",
    wave_size: int = WAVE_SIZE,
    interval: str | None = None,
    on_fault: OnFault = "stop",
    on_late: OnLate = "fail",
    fail_on_halt: bool = False,
) -> StreamingQuery:
    """Send each message as JSON, at least once. Only 201 counts as success; there are no retries.

    A failed call or an undecodable record stops its partition for the rest of the run, while other
    partitions continue. With ``fail_on_halt``, the job then fails at the end of the batch. The next
    run resumes from the failed record. Partitions never rewind: a record that arrives after higher
    offsets were sent is written to the journal's ``late`` table, and fails the job unless
    ``on_late`` is ``"go_on"``.
    """
    options = (on_conflict, wave_size, on_fault, on_late, fail_on_halt)
    runner = DeliveryRunner(endpoint, registry, DeliveryJournal(journal), *options)
    return runner.start(spark, source, checkpoint, interval)

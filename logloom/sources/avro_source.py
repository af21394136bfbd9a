"""An Avro log source with an error-handling policy for undecodable records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.avro_logs import UNDECODABLE, decode_avro_log
from logloom.schemas import POSITION_COLUMNS, RecordType
from logloom.sinks.outputs import Output, to_table, to_writer
from logloom.sinks.quarantine import Quarantine
from logloom.sources.logs import Log
from logloom.sources.registry import Registry


class UndecodableRecordError(Exception):
    """Raised when a job in strict mode encounters a record it cannot decode."""


@dataclass(frozen=True)
class AvroSource:
    """An Avro log and the registry of its writer schemas.

    Undecodable records are written unchanged, with their fault, to the table at ``quarantine``.
    With ``strict``, the first one fails the job instead, before any of its batch is written.
    """

    log: Log
    registry: Registry
    quarantine: str | None = None
    strict: bool = False

    def __post_init__(self) -> None:
        if not (self.quarantine or self.strict):
            raise ValueError(
                "give a quarantine location, or set strict to fail on bad records"
            )

    def read(self, spark: SparkSession, record_type: RecordType) -> DataFrame:
        return decode_avro_log(
            self.log.read(spark), record_type, self.registry.current(spark)
        )

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return Quarantine(self.quarantine).read(spark)

    @property
    def dead_letter_output(self) -> Output:
        """The output applying the error policy to a decoded log. List it before other outputs."""
        if self.strict:
            return to_writer(
                _raise_undecodable, [*POSITION_COLUMNS, "verdict"], UNDECODABLE
            )
        return to_table(
            Quarantine(self.quarantine).arrivals, UNDECODABLE, fault="verdict"
        )


def _raise_undecodable(dead: DataFrame, token: str | None) -> None:
    first_row = dead.orderBy(*POSITION_COLUMNS).first()
    raise UndecodableRecordError(
        f"{first_row.verdict} at partition {first_row.partition_no}, offset {first_row.offset_no}"
    )

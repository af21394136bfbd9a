"""Dead-letter storage that keeps raw undecodable records and their faults for reprocessing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.avro_logs import DEAD_LETTER_SCHEMA, decode_avro_log
from logloom.operators.ordered import last_per_key
from logloom.schemas import LOG_COLUMNS, POSITION_COLUMNS, RecordType
from logloom.sinks.tables import AppendTable
from logloom.sources.registry import Registry

_RECORD_ID_COLUMNS = ["topic", *POSITION_COLUMNS]


@dataclass(frozen=True)
class Quarantine:
    path: str

    @property
    def arrivals(self) -> AppendTable:
        """Every record ever quarantined, with its original fault."""
        return AppendTable(self.path, DEAD_LETTER_SCHEMA)

    @property
    def reviews(self) -> AppendTable:
        """Records whose fault changed, with one commit per review. A null fault means released."""
        return AppendTable(f"{self.path}/_reviews", DEAD_LETTER_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the records still in quarantine, each with its latest fault."""
        reviews_df = self.reviews.read_with_commit(spark, None)
        invalid_df = last_per_key(reviews_df, _RECORD_ID_COLUMNS, ["commit"]).filter(
            "fault IS NOT NULL"
        )
        unchanged_df = self.arrivals.read(spark).join(
            reviews_df, _RECORD_ID_COLUMNS, "left_anti"
        )
        return unchanged_df.unionByName(invalid_df.drop("commit"))

    def review(
        self, spark: SparkSession, record_type: RecordType, registry: Registry
    ) -> None:
        """Retry quarantined records with the current schemas and release those that decode."""
        changed_df = decode_avro_log(self.read(spark), record_type, registry).filter(
            "verdict != fault"
        )
        self.reviews.append(
            changed_df.selectExpr(*LOG_COLUMNS, "nullif(verdict, 'ok') AS fault")
        )

    def last_released(self, spark: SparkSession) -> DataFrame:
        return self.reviews.read_last(spark).filter("fault IS NULL").drop("fault")

"""Schema registry that maps schema ids to writer schemas."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.avro_types import parse_record_layout
from logloom.schemas import Layout, RecordType

# Limit the number of schemas because they are sent to every task.
MAX_SCHEMAS = 10_000


@dataclass(frozen=True)
class Registry:
    """Registered writer schemas. If ``path`` is set, jobs reload them before each batch."""

    layouts: Mapping[int, Layout]
    path: str | None = None

    @classmethod
    def of(cls, *records: RecordType) -> "Registry":
        """Build a registry from the writer schemas of the given record types."""
        return cls(
            {record_type.schema_id: record_type.layout for record_type in records}
        )

    @classmethod
    def from_schemas(cls, schemas: Mapping[int, str]) -> "Registry":
        """Build a registry from Avro JSON schemas keyed by schema id."""
        return cls(
            {
                schema_id: parse_record_layout(schema_json)
                for schema_id, schema_json in schemas.items()
            }
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Registry":
        """Build a registry from a table with ``schema_id`` and ``schema_json`` columns."""
        rows = table.select("schema_id", "schema_json").take(MAX_SCHEMAS + 1)
        if len(rows) > MAX_SCHEMAS:
            raise ValueError(
                f"more than {MAX_SCHEMAS} schemas; pass only the subjects in use"
            )
        return cls.from_schemas(dict(rows))

    @classmethod
    def following(cls, spark: SparkSession, path: str) -> "Registry":
        """Load a refreshable registry from a Parquet table that may gain schemas at any time."""
        return cls(cls.from_table(spark.read.parquet(path)).layouts, path)

    def current(self, spark: SparkSession) -> "Registry":
        return self.following(spark, self.path) if self.path else self

    def restricted_to(self, schema_ids: Iterable[int]) -> "Registry":
        return Registry(
            {
                schema_id: self.layouts[schema_id]
                for schema_id in self.layouts.keys() & schema_ids
            }
        )

    def readable_as(self, record_type: RecordType) -> dict[int, Layout]:
        """Return the layouts that match every required field of a record type by name and type."""
        required_fields = {
            (field.name, field.kind)
            for field in record_type.fields
            if field.default is None
        }
        return {
            schema_id: layout
            for schema_id, layout in sorted(self.layouts.items())
            if required_fields <= set(layout)
        }

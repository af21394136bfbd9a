"""Inputs and working directory for a single run of a built-in query."""

from pyspark.sql import SparkSession

from logloom.sources.avro_source import AvroSource
from logloom.sources.catalog import Catalog
from logloom.sources.logs import ParquetLog
from logloom.workspace import new_workspace_path


class RunContext:
    """Provides a job with the landed tables and a new output directory on shared storage."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str):
        self.tables = Catalog(spark, data_dir)
        self.folder = new_workspace_path(spark, label)

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def avro_source(self, log_name: str, quarantine: str = "quarantine") -> AvroSource:
        return AvroSource(
            self.tables.log(log_name), self.tables.registry, self.path(quarantine)
        )

    def new_log(self, topic: str, **options) -> ParquetLog:
        return ParquetLog(self.path(topic), topic, **options).create(self.tables.spark)

"""Working directories on storage shared by all executors.

Writing a table there truncates lineage, and intermediate results survive the loss of an executor.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import NO_SUCCESS_FILE_OPTIONS, is_local
from logloom.sources import files

SEQUENCE_COLUMN = "sequence_no"


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """An unused path under the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/logloom/{label}-{uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-"))
    return sc.getCheckpointDir()


class Scratch:
    """A new directory for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_workspace_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def write(self, df: DataFrame, *partition_by: str) -> str:
        """Write the DataFrame as a new Parquet table and return its path."""
        path = f"{self._folder}/{uuid4().hex}"
        df.write.options(**NO_SUCCESS_FILE_OPTIONS).partitionBy(*partition_by).parquet(
            path
        )
        return path

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back, so the planner knows its size."""
        return df.sparkSession.read.schema(df.schema).parquet(
            self.write(df, *partition_by)
        )

    def keep_numbered(self, df: DataFrame) -> DataFrame:
        """Like :meth:`keep`, but add a unique ``sequence_no`` to break ties between equal rows."""
        return self.keep(
            df.withColumn(SEQUENCE_COLUMN, F.monotonically_increasing_id())
        )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the input of a lazy result. The table lasts as long as the shared directory."""
    return Scratch(df.sparkSession).keep(df)

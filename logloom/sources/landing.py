"""Batch and streaming readers for files that an upstream system writes to a landing zone.

``options`` are passed to the stream reader. ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` limits
the batch size. The latter accepts a unit suffix, as in ``500g``.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from logloom.sources import files

_MAX_FILES = "maxfilespertrigger"
_MAX_BYTES = "maxbytespertrigger"

# By default, a file stream ignores files more than a week older than the newest one it has seen.
_STREAM_DEFAULTS = {"maxfileage": "36500d"}

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


@dataclass(frozen=True)
class LandedTable:
    """A Parquet file or directory with an explicit schema."""

    path: str
    schema: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path).select(*self._columns)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = _stream_reader(spark, self.options).schema(self.schema)
        return reader.parquet(_stream_path(spark, self.path)).select(*self._columns)

    @property
    def is_bounded(self) -> bool:
        return bool(_normalize_options(self.options).keys() & {_MAX_FILES, _MAX_BYTES})

    def batches_for(self, file_sizes: Sequence[int]) -> int:
        """Return the number of batches needed for these files under the per-trigger limits."""
        options = _normalize_options(self.options)
        totals = (len(file_sizes), sum(file_sizes))
        limits = (
            float(options.get(name, math.inf)) for name in (_MAX_FILES, _MAX_BYTES)
        )
        return max(
            1, *(math.ceil(total / limit) for total, limit in zip(totals, limits))
        )

    def stream_of_files(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` and ``length`` of new files, ignoring the per-trigger limits."""
        options = _normalize_options(self.options)
        unbounded_options = {
            name: options[name] for name in options.keys() - {_MAX_FILES, _MAX_BYTES}
        }
        reader = _stream_reader(spark, unbounded_options).option(
            "recursiveFileLookup", True
        )
        file_listing = reader.load(
            _stream_path(spark, self.path), "binaryFile", _FILE_SCHEMA
        )
        return file_listing.select("path", "length")

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        if files.is_file(spark, self.path):
            return self.read(spark)
        escaped_paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*escaped_paths).select(*self._columns)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class LandedLines:
    """UTF-8 text files with an optional byte order mark. LF is the only line separator."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream each line as ``body``, with its ``source_file``."""
        reader = _stream_reader(spark, self.options)
        lines = reader.text(
            _stream_path(spark, self.path), lineSep="\n", recursiveFileLookup=True
        )
        return lines.selectExpr("_metadata.file_path AS source_file", "value AS body")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file, with its path as ``dump_id`` and its contents as ``dump_json``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("dump_id"), F.col("value").alias("dump_json")
    )


def _stream_reader(spark: SparkSession, options: Mapping[str, str]) -> DataStreamReader:
    return spark.readStream.options(**(_STREAM_DEFAULTS | _normalize_options(options)))


def _normalize_options(options: Mapping[str, str]) -> dict[str, str]:
    """Lowercase option names, since Spark ignores case, and convert the size limit to bytes."""
    normalized = {name.lower(): str(value) for name, value in options.items()}
    if size_match := re.fullmatch(
        r"(\d+)([kmgt])b?", normalized.get(_MAX_BYTES, "").lower()
    ):
        normalized[_MAX_BYTES] = str(
            int(size_match[1]) * 1024 ** ("kmgt".index(size_match[2]) + 1)
        )
    return normalized


def _stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams reject plain file paths."""
    return f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path

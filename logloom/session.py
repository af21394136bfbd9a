"""Helpers for building and configuring Spark sessions and running concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark's default timestamp encoding is slower to write and has no statistics for data skipping.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Omit the _SUCCESS marker for directories that are only read after their write has returned.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_SESSION_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Jobs build and compile similar plans for every batch. These two settings cut that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_SETTINGS_LOCK = RLock()


def build_session(
    name: str = "logloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session for logloom jobs. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution cannot choose one.

    Uses the session's shuffle setting, or the core count for a local session that leaves it unset.
    """
    config_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(config_key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(config_key))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently, wait for all to finish, then raise if any failed."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()

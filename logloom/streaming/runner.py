"""Starts streaming queries whose batches are written exactly once.

Every job takes a ``checkpoint`` location for its progress and state, and a trigger ``interval``
such as ``"10 seconds"``. Without an interval, it processes all available data and stops.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.schemas import POSITION_COLUMNS
from logloom.session import PARQUET_SETTINGS, default_settings, get_shuffle_partitions
from logloom.sources import files
from logloom.workspace import Scratch

# Takes a batch and its idempotency token. A batch replayed after a restart has the same token.
BatchWriter = Callable[[DataFrame, str], None]

# Partition multiplier for batches with few partitions. A higher value would mostly add small files.
_WIDENING_FACTOR = 4

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# On a mounted file system, Spark's default checkpoint file manager spawns several processes per
# rename to check for symlinks. This manager performs the same rename without them.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


class PartitionHaltedError(Exception):
    """Raised when a partition halts and the job is configured to fail on a halt."""


def start_job(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, using the RocksDB state store unless the session overrides it."""
    spark = stream.sparkSession
    # The query id is tied to the checkpoint, so tokens differ between jobs that share a sink.
    query_id = Future()
    session_aqe = spark.conf.get(_AQE_ENABLED_CONF)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Concurrent file writers let a task with few output partitions skip sorting by partition.
        conf = batch.sparkSession.conf
        conf.set(_MAX_FILE_WRITERS_CONF, conf.get(_MAX_FILE_WRITERS_CONF, "4"))
        # Spark plans stateful operators without AQE. That planning is done, so the writer can use it.
        streaming_aqe = conf.get(_AQE_ENABLED_CONF)
        conf.set(_AQE_ENABLED_CONF, session_aqe)
        try:
            write_batch(batch, f"{query_id.result()}-{batch_id}")
        finally:
            conf.set(_AQE_ENABLED_CONF, streaming_aqe)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    defaults = {
        **PARQUET_SETTINGS,
        **(_MOUNTED_CHECKPOINT_SETTINGS if files.is_mounted(spark, checkpoint) else {}),
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        # With changelogs, snapshots rely on background maintenance, which short jobs never reach.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": (
            "true" if interval else "false"
        ),
    }
    with default_settings(spark, defaults):
        query = writer.start()
    query_id.set_result(query.id)
    return query


def start_with_materialized_batches(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that materializes each batch before passing it to the writer.

    The writer can then read the batch repeatedly, or skip it if it was written before a restart.
    Stateful streams require this because their state advances whenever a batch is computed.
    """

    def write_materialized(batch: DataFrame, token: str) -> None:
        with Scratch(batch.sparkSession) as scratch:
            write_batch(scratch.keep(batch), token)

    return start_job(stream, write_materialized, checkpoint, interval)


def repartition_small_batch(batch: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition a batch that would leave most cores idle during expensive per-row work.

    Spark already splits large files, so only small batches and topics with few partitions shuffle.
    """
    n_partitions = _WIDENING_FACTOR * batch.rdd.getNumPartitions()
    has_idle_cores = (
        0 < n_partitions <= batch.sparkSession.sparkContext.defaultParallelism
    )
    return batch.repartition(n_partitions, *partition_by) if has_idle_cores else batch


def raise_if_halted(failures: DataFrame) -> None:
    """Raise for the first recorded failure, if any. Each row holds a position and a ``cause``."""
    if failure := failures.orderBy(*POSITION_COLUMNS).first():
        raise PartitionHaltedError(
            f"partition {failure.partition_no} halted at offset {failure.offset_no}: {failure.cause}"
        )


def await_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call.

    ``processAllAvailable`` returns after the first empty poll, which may have started before the
    call, so it is called twice.
    """
    for _ in range(2):
        query.processAllAvailable()


def await_queries(*queries: StreamingQuery) -> None:
    """Await each query in order. On reaching a failed query, stop the rest and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()

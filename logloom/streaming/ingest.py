"""Jobs that ingest posted JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.batch.intake import publish_lines, publish_requests
from logloom.schemas import MESSAGE
from logloom.sources.avro_source import AvroSource
from logloom.sources.landing import LandedLines, LandedTable
from logloom.sources.logs import Log
from logloom.sources.registry import Registry
from logloom.streaming.in_order import start_ordered_stream
from logloom.streaming.loading import insert_new_messages
from logloom.streaming.runner import await_queries, repartition_small_batch, start_job


def ingest_messages(
    spark: SparkSession,
    requests: LandedTable,
    sink: Log,
    rejects: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate incoming requests and publish or reject each one exactly once."""

    def write_batch(batch: DataFrame, token: str) -> None:
        publish_requests(
            spark, repartition_small_batch(batch, ["request_id"]), sink, rejects, token
        )

    return start_ordered_stream(
        spark, requests, write_batch, checkpoint, interval, ["request_id"]
    )


def ingest_json_lines(
    spark: SparkSession,
    lines: LandedLines,
    sink: Log,
    rejects: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest JSON Lines files, such as exports, reading each file once.

    Every line is either published or rejected, including empty and duplicate lines.
    """

    def write_batch(batch: DataFrame, token: str) -> None:
        publish_lines(spark, batch, sink, rejects, token)

    return start_job(lines.stream(spark), write_batch, checkpoint, interval)


def ingest_and_store(
    spark: SparkSession,
    requests: LandedTable,
    sink: Log,
    rejects: str,
    store: str,
    checkpoint: str,
) -> StreamingQuery:
    """Ingest all available requests, then load the resulting log into an insert-only store.

    Each stage resumes from its own checkpoint. The log must contain only records from this job.
    """
    await_queries(
        ingest_messages(spark, requests, sink, rejects, f"{checkpoint}/ingest")
    )
    message_source = AvroSource(sink, Registry.of(MESSAGE), strict=True)
    return insert_new_messages(spark, message_source, store, f"{checkpoint}/load")

"""Batch jobs that validate incoming requests and route them to accepted or rejected outputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.avro_logs import encode_avro_log
from logloom.operators.ordered import balanced_block_number
from logloom.operators.publishing import assign_offsets, with_partition
from logloom.operators.records import key_by_id
from logloom.operators.validation import (
    ACCEPTED_CONDITION,
    REJECTED_CONDITION,
    validate_messages,
)
from logloom.schemas import MESSAGE, MESSAGE_SCHEMA, REQUEST_SCHEMA
from logloom.sinks.outputs import to_table, to_writer, write_outputs
from logloom.sinks.tables import AppendTable
from logloom.sources.logs import Log
from logloom.workspace import SEQUENCE_COLUMN


def accepted_requests_table(path: str) -> AppendTable:
    """Return the table of valid requests, with status code and message fields."""
    request_ddl = "request_id BIGINT, received_at TIMESTAMP, client_app STRING"
    return AppendTable(path, f"{request_ddl}, status_code INT, {MESSAGE_SCHEMA}")


def rejected_requests_table(path: str) -> AppendTable:
    """Return the table of rejected requests, with body, status code and reason."""
    return AppendTable(path, f"{REQUEST_SCHEMA}, status_code INT, reason STRING")


def rejected_lines_table(path: str) -> AppendTable:
    """Return the table of rejected lines (``body``), with source file, status code and reason."""
    return AppendTable(
        path, "source_file STRING, body STRING, status_code INT, reason STRING"
    )


def validate_requests(
    spark: SparkSession,
    requests: DataFrame,
    accepted: str,
    rejects: str,
    token: str | None = None,
) -> None:
    """Split requests into an accepted table and a rejects table with rejection reasons."""
    outputs = [
        to_table(rejected_requests_table(rejects), REJECTED_CONDITION),
        to_table(accepted_requests_table(accepted), ACCEPTED_CONDITION),
    ]
    write_outputs(validate_messages(requests), outputs, token)


def publish_requests(
    spark: SparkSession,
    requests: DataFrame,
    sink: Log,
    rejects: str,
    token: str | None = None,
) -> None:
    """Publish valid requests in arrival order, keyed by message id, and quarantine the rest."""

    def with_offsets(valid_df: DataFrame) -> DataFrame:
        return assign_offsets(
            valid_df,
            sink,
            ["request_id"],
            blocks=balanced_block_number(valid_df, "request_id"),
        )

    _publish(requests, sink, with_offsets, rejected_requests_table(rejects), token)


def publish_lines(
    spark: SparkSession,
    lines_df: DataFrame,
    sink: Log,
    rejects: str,
    token: str | None = None,
) -> None:
    """Publish valid lines in read order, keyed by message id, and quarantine the rest."""

    def with_offsets(valid_df: DataFrame) -> DataFrame:
        return assign_offsets(valid_df, sink, [SEQUENCE_COLUMN])

    sequenced_df = lines_df.withColumn(SEQUENCE_COLUMN, F.monotonically_increasing_id())
    _publish(sequenced_df, sink, with_offsets, rejected_lines_table(rejects), token)


def _publish(
    raw_df: DataFrame,
    sink: Log,
    with_offsets: Callable[[DataFrame], DataFrame],
    rejects: AppendTable,
    token: str | None,
) -> None:
    """Route rows to ``sink`` or ``rejects``, parsing, encoding and hashing each only once."""

    def append_to_sink(valid_df: DataFrame, token: str | None) -> None:
        sink.append(with_offsets(valid_df), token)

    output_columns = [
        *raw_df.drop("body").columns,
        "partition_no",
        "rec_key",
        "rec_value",
    ]
    validated_df = with_partition(
        encode_avro_log(key_by_id(validate_messages(raw_df)), MESSAGE), sink
    )
    outputs = [
        to_table(rejects, REJECTED_CONDITION),
        to_writer(append_to_sink, output_columns, ACCEPTED_CONDITION),
    ]
    write_outputs(validated_df, outputs, token)

"""Sessionization and time-range join jobs that accept arbitrarily late data.

Spark's session windows and stream-stream joins drop rows that arrive behind the watermark. To avoid
dropping any, these jobs keep their state in tables instead.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.times import filter_to_batch_time_range
from logloom.operators.avro_logs import DECODABLE, decode_avro_log
from logloom.operators.joins import prefilter_by_batch_keys
from logloom.operators.messages import match_publications
from logloom.operators.sessions import (
    PAIR_EXPRS,
    SESSION_KEY,
    SESSION_SCHEMA,
    compute_session_changes,
)
from logloom.operators.validation import get_accepted_messages
from logloom.schemas import MESSAGE, POSITION_COLUMNS
from logloom.sinks.outputs import to_writer
from logloom.sinks.tables import AppendTable, KeyedTable
from logloom.sources.avro_source import AvroSource
from logloom.sources.landing import LandedTable
from logloom.sources.logs import Log
from logloom.sources.registry import Registry
from logloom.streaming.decoding import start_decoding
from logloom.streaming.runner import start_job

_MATCH_PAIR_SCHEMA = (
    "request_id BIGINT, partition_no BIGINT, offset_no BIGINT, msg_id STRING"
)


def sessions_table(path: str) -> KeyedTable:
    """Return the table of conversation sessions, including open ones."""
    return KeyedTable(path, SESSION_SCHEMA, SESSION_KEY)


def track_conversations(
    spark: SparkSession,
    source: AvroSource,
    table: str,
    checkpoint: str,
    silence: timedelta = timedelta(minutes=30),
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize messages into a table. A late message may extend a session or merge two."""
    sessions = sessions_table(table)

    def write_batch(messages: DataFrame, token: str) -> None:
        stored_sessions = sessions.read(spark, messages.selectExpr(*PAIR_EXPRS))
        sessions.merge(
            compute_session_changes(messages, stored_sessions, silence), token
        )

    output = to_writer(write_batch, ["msg_from", "msg_to", "created_at"], DECODABLE)
    return start_decoding(
        spark, source, MESSAGE, [output], checkpoint, interval, in_order=False
    )


def matches_table(path: str) -> AppendTable:
    """Return the table of candidate request-to-record matches and their publication delays."""
    return AppendTable(path, f"{_MATCH_PAIR_SCHEMA}, delay_micros BIGINT")


def match_requests(
    spark: SparkSession,
    requests: LandedTable,
    source: Log,
    registry: Registry,
    table: str,
    checkpoint: str,
    earliest: timedelta = timedelta(minutes=-1),
    latest: timedelta = timedelta(minutes=10),
    interval: str | None = None,
) -> StreamingQuery:
    """Join accepted requests to logged messages on message id within a time range.

    A match is written in the first batch in which both sides have arrived. Each batch is decoded
    with the schemas registered at the time it is processed.
    """
    join_state = AppendTable(
        f"{checkpoint}/arrivals",
        f"{_MATCH_PAIR_SCHEMA}, happened_at TIMESTAMP, side STRING",
        ("side",),
    )
    request_stream = get_accepted_messages(requests.stream(spark)).selectExpr(
        "'request' AS side",
        "request_id",
        "msg_id AS requested_id",
        "received_at AS happened_at",
    )
    message_stream = source.stream(spark).selectExpr(
        "'message' AS side",
        *POSITION_COLUMNS,
        "rec_key",
        "rec_value",
        "created_at AS happened_at",
    )

    def find_matches(request_side: DataFrame, message_side: DataFrame) -> DataFrame:
        return match_publications(
            request_side.filter("side = 'request'").withColumnRenamed(
                "happened_at", "received_at"
            ),
            message_side.filter("side = 'message'").withColumnRenamed(
                "happened_at", "created_at"
            ),
            earliest,
            latest,
        )

    def write_batch(batch: DataFrame, token: str) -> None:
        events = (
            decode_avro_log(batch, MESSAGE, registry.current(spark))
            .filter(f"side = 'request' OR {DECODABLE}")
            .withColumn("msg_id", F.coalesce("requested_id", "msg_id"))
        )
        commit = join_state.append(events, token)
        new_events = join_state.read(spark, [commit])
        matches = find_matches(new_events, new_events)
        if prior_commits := range(commit):
            margin = max(abs(earliest), abs(latest))
            history = filter_to_batch_time_range(
                join_state.read(spark, prior_commits), new_events, "happened_at", margin
            )
            history = prefilter_by_batch_keys(history, new_events, ["msg_id"])
            matches = matches.unionByName(
                find_matches(new_events, history)
            ).unionByName(find_matches(history, new_events))
        matches_table(table).append(matches, token)

    event_stream = request_stream.unionByName(
        message_stream, allowMissingColumns=True
    ).filter("happened_at IS NOT NULL")
    return start_job(event_stream, write_batch, f"{checkpoint}/progress", interval)

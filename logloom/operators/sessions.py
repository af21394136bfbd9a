"""Sessionize messages between two parties using an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import to_micros, period_index

PAIR_COLUMNS = ["party_a", "party_b"]
PAIR_EXPRS = (
    "least(msg_from, msg_to) AS party_a",
    "greatest(msg_from, msg_to) AS party_b",
)
SESSION_KEY = (*PAIR_COLUMNS, "started_at")
SESSION_SCHEMA = (
    "party_a STRING, party_b STRING, started_at TIMESTAMP, ended_at TIMESTAMP, "
    "messages BIGINT, sent_by_a BIGINT"
)


def compute_session_changes(
    messages: DataFrame, existing_sessions: DataFrame, gap_duration: timedelta
) -> DataFrame:
    """Return new and updated sessions, plus ``deleted`` rows for the sessions merged into them.

    Messages are pre-aggregated into time buckets of ``gap_duration``, which cannot span two
    sessions. This limits skew: a hot pair contributes one row per bucket regardless of its volume.
    """
    partial_sessions = _build_partial_sessions(messages, gap_duration)
    affected_sessions = existing_sessions.join(
        partial_sessions.select(*PAIR_COLUMNS).distinct(), PAIR_COLUMNS, "left_semi"
    )
    combined_df = partial_sessions.withColumn("_known", F.lit(False)).unionByName(
        affected_sessions.withColumn("_known", F.lit(True))
    )

    pair_window = Window.partitionBy(*PAIR_COLUMNS).orderBy("started_at", "_known")
    previous_end = F.max("ended_at").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("started_at") - F.unix_micros(previous_end)
    sessions = (
        combined_df.withColumn("_opens", gap_micros > to_micros(gap_duration))
        .withColumn("_session", F.count_if("_opens").over(pair_window))
        .groupBy(*PAIR_COLUMNS, "_session")
        .agg(
            *_session_aggregates(),
            F.expr("collect_list(if(_known, started_at, NULL)) AS _replaced"),
            F.bool_and("_known").alias("_unchanged"),
        )
        .filter("NOT _unchanged")
    )
    start_times = F.expr("explode(array_union(array(started_at), _replaced))")
    return sessions.withColumn("_start", start_times).selectExpr(
        *PAIR_COLUMNS,
        "_start AS started_at",
        "ended_at",
        "messages",
        "sent_by_a",
        "_start != started_at AS deleted",
    )


def _build_partial_sessions(messages: DataFrame, gap_duration: timedelta) -> DataFrame:
    return (
        messages.filter("created_at IS NOT NULL")
        .selectExpr(
            *PAIR_EXPRS,
            "created_at AS started_at",
            "created_at AS ended_at",
            "1L AS messages",
            "bigint(msg_from <= msg_to) AS sent_by_a",
        )
        .groupBy(
            *PAIR_COLUMNS, period_index("started_at", gap_duration).alias("_period")
        )
        .agg(*_session_aggregates())
        .drop("_period")
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("messages").alias("messages"),
        F.sum("sent_by_a").alias("sent_by_a"),
    ]

"""Reconciles logged messages against requests and a store, and enriches them with person data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import to_micros, period_index, utc_day
from logloom.operators.avro_logs import DECODABLE, TOMBSTONE, UNDECODABLE
from logloom.operators.joins import grid_join, lookup_join
from logloom.operators.ordered import last_per_key
from logloom.operators.validation import ACCEPTED_CONDITION, REJECTED_CONDITION
from logloom.schemas import MESSAGE, MESSAGE_CONTENT_COLUMNS, PERSON, POSITION_COLUMNS
from logloom.workspace import materialize


def content(alias: str) -> Column:
    """Packs all message fields except the id into a struct for null-safe comparison."""
    return F.struct(*MESSAGE_CONTENT_COLUMNS).alias(alias)


def enrich_messages(messages: DataFrame, people: DataFrame) -> DataFrame:
    """Adds sender and recipient names to each message. Ids in ``people`` must be unique."""
    person_lookup = materialize(people.select(*PERSON.columns))
    participants = messages.select(*POSITION_COLUMNS, "msg_id", "msg_from", "msg_to")
    enriched = participants
    for role in ("from", "to"):
        names = person_lookup.toDF(f"msg_{role}", f"{role}_name", f"{role}_lastname")
        joined = lookup_join(
            enriched,
            names,
            [f"msg_{role}"],
            "left",
            POSITION_COLUMNS,
            keys_from=participants,
        )
        enriched = joined.select(*enriched.columns, *names.columns[1:])
    return enriched


def message_conflicts(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Finds duplicate ids that an insert-only store would reject, and whether their contents match."""
    logged = messages.select(
        *MESSAGE.columns, F.struct(*POSITION_COLUMNS).alias("position")
    )
    versions = (
        logged.unionByName(store.select(*MESSAGE.columns), allowMissingColumns=True)
        .groupBy(*MESSAGE.columns)
        .agg(
            F.count("position").alias("log_records"),
            F.expr("bool_or(position IS NULL) AS in_store"),
            F.min("position").alias("position"),
        )
    )
    return (
        versions.groupBy("msg_id")
        .agg(
            F.sum("log_records").alias("log_records"),
            F.bool_or("in_store").alias("in_store"),
            F.count("*").alias("contents"),
            F.min("position").alias("position"),
        )
        .filter("log_records + int(in_store) > 1")
        .selectExpr(
            "msg_id",
            "log_records",
            "in_store",
            "contents",
            "contents = 1 AS harmless",
            "position.*",
        )
    )


def first_conflicts(decoded: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Returns the position and ``cause`` of each partition's first record that cannot be inserted.

    The cause is ``undecodable``, the ``cause`` listed for its ``msg_id`` in ``existing_ids``, or
    ``repeated_id`` if the id occurs earlier in log order. A partition fails no later than an id's
    second occurrence, so each task emits at most two records per id and partition.
    """
    partition_window = Window.partitionBy("msg_id", "partition_no").orderBy("offset_no")
    earliest = (
        decoded.filter(DECODABLE)
        .select(
            "msg_id",
            *POSITION_COLUMNS,
            F.row_number().over(partition_window).alias("_nth"),
        )
        .filter("_nth <= 2")
        .drop("_nth")
    )
    # An existing id has a null position, so it sorts before the records that conflict with it.
    # Among the preceding causes, the lexicographically greatest takes precedence.
    preceding_window = (
        Window.partitionBy("msg_id")
        .orderBy(*POSITION_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    conflicts = earliest.unionByName(
        existing_ids.distinct(), allowMissingColumns=True
    ).select(
        *POSITION_COLUMNS,
        F.max(F.expr("coalesce(cause, 'repeated_id')"))
        .over(preceding_window)
        .alias("cause"),
    )
    undecodable = decoded.filter(UNDECODABLE).selectExpr(
        *POSITION_COLUMNS, "'undecodable' AS cause"
    )
    return (
        conflicts.dropna()
        .unionByName(undecodable)
        .groupBy("partition_no")
        .agg(
            F.min("offset_no").alias("offset_no"),
            F.min_by("cause", "offset_no").alias("cause"),
        )
    )


def latest_changes(decoded: DataFrame) -> DataFrame:
    """Returns the latest position and content per id, flagging tombstones as ``deleted``."""
    changes = decoded.selectExpr(
        f"if({TOMBSTONE}, key_text, msg_id) AS msg_id",
        *MESSAGE_CONTENT_COLUMNS,
        f"{TOMBSTONE} AS deleted",
        *POSITION_COLUMNS,
    )
    return last_per_key(
        changes.filter("msg_id IS NOT NULL"), ["msg_id"], POSITION_COLUMNS
    )


def with_change_kind(current: DataFrame, original: DataFrame) -> DataFrame:
    """Labels each message as inserted, updated or unchanged relative to an earlier store snapshot."""
    joined = current.withColumn("_now", content("_now")).join(
        original.select("msg_id", content("_then")), "msg_id", "left"
    )
    return joined.selectExpr(
        *current.columns,
        """CASE WHEN _then IS NULL THEN 'inserted' WHEN _then = _now THEN 'unchanged'
            ELSE 'updated' END AS change_kind""",
    )


def verify_stored_messages(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Returns the stored message for each ``request_id`` and whether it matches the sent content."""
    expected = requests.select("request_id", "msg_id", content("_sent"))
    joined = lookup_join(
        expected, store.select(*MESSAGE.columns), ["msg_id"], "left", ["request_id"]
    )
    content_matches = (content("_stored") == F.col("_sent")).alias("same_content")
    return joined.select("request_id", *MESSAGE.columns, content_matches)


def lost_messages(accepted: DataFrame, messages: DataFrame) -> DataFrame:
    """Finds accepted requests whose message is missing from the log, noting if the id is present."""
    request_cols = ("request_id", "received_at", "client_app")
    # Materialize the requests: they are reused below, and rereading is cheaper than reparsing.
    accepted = materialize(accepted.select(*request_cols, *MESSAGE.columns))
    logged = messages.select(*MESSAGE.columns).distinct()
    missing = lookup_join(
        accepted, logged, MESSAGE.columns, "left_anti", ["request_id"]
    )

    logged_ids = messages.select("msg_id").distinct().withColumn("_logged", F.lit(True))
    missing = lookup_join(
        missing, logged_ids, ["msg_id"], "left", ["request_id"], keys_from=accepted
    )
    return missing.selectExpr(
        *request_cols,
        "msg_id",
        "if(_logged, 'content_absent', 'id_absent') AS loss_kind",
    )


def rejection_rates(validated: DataFrame) -> DataFrame:
    """Computes the request rejection rate and distinct accepted id count per day and client."""
    return (
        validated.groupBy(utc_day("received_at").alias("received_day"), "client_app")
        .agg(
            F.count("*").alias("requests"),
            F.expr(f"count_if({REJECTED_CONDITION}) AS rejected"),
            F.expr(
                f"count(DISTINCT if({ACCEPTED_CONDITION}, msg_id, NULL)) AS accepted_ids"
            ),
        )
        .selectExpr(
            "received_day",
            "client_app",
            "requests",
            "rejected",
            "rejected / requests AS rejection_rate",
            "accepted_ids",
        )
    )


def match_publications(
    requests: DataFrame, messages: DataFrame, min_delay: timedelta, max_delay: timedelta
) -> DataFrame:
    """Joins requests to messages with the same id created ``min_delay`` to ``max_delay`` later.

    The range join bins time by the width of that interval and joins each request only to the two
    bins it overlaps. This avoids comparing every retry of an id with all of that id's messages.
    """
    bin_width = max_delay - min_delay
    bins = F.explode(
        F.sequence(
            period_index("_from", bin_width), period_index("_from", bin_width) + 1
        )
    )
    binned_requests = (
        requests.select("request_id", "msg_id", "received_at")
        .withColumn(
            "_from",
            F.timestamp_micros(F.unix_micros("received_at") + to_micros(min_delay)),
        )
        .withColumn("_period", bins)
    )
    binned_messages = messages.filter("created_at IS NOT NULL").select(
        *POSITION_COLUMNS,
        "msg_id",
        "created_at",
        period_index("created_at", bin_width).alias("_period"),
    )
    delay = F.unix_micros("created_at") - F.unix_micros("received_at")
    return (
        grid_join(
            binned_requests,
            binned_messages,
            ["msg_id", "_period"],
            ["request_id"],
            POSITION_COLUMNS,
        )
        .select("request_id", *POSITION_COLUMNS, "msg_id", delay.alias("delay_micros"))
        .filter(
            F.col("delay_micros").between(to_micros(min_delay), to_micros(max_delay))
        )
    )

"""Detect runaway senders by comparing recent activity with each sender's historical baseline.

A consistently high-volume service is normal; the same volume from a quiet client is an anomaly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.workspace import Scratch, materialize

# Counts that indicate a runaway sender. In the baseline, ``strangers`` counts recipients messaged
# exactly once, whose share estimates the probability that the next recipient is new (Good 1953).
SENDER_FEATURES = ("messages", "to_one_recipient", "retries", "strangers")

# To allow for drift, only counts above this multiple of the expected count add to the score.
_TOLERANCE = 1.5


def detect_runaway_senders(
    baseline_df: DataFrame, recent_df: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return ``SENDER_FEATURES``, ``expected_messages`` and ``score`` for each recent ``sender``.

    Expected counts use the sender's baseline rate, plus one as a margin for short histories. New
    senders use the 90th percentile of known senders. The score is the largest excess of any feature
    in Poisson standard deviations. ``reasons`` lists the features above the threshold.
    """
    columns = (
        "msg_from AS sender",
        "msg_id",
        "msg_to",
        "unix_seconds(created_at) AS second",
    )
    combined_df = baseline_df.selectExpr(*columns, "false AS recent").union(
        recent_df.selectExpr(*columns, "true")
    )
    with Scratch(baseline_df.sparkSession) as scratch:
        messages = scratch.keep(combined_df)
        sender_stats = materialize(_compute_sender_features(messages))
        period_ratio = _period_length_ratio(messages)
    p90_exprs = (
        f"coalesce(percentile_approx(past_{feature}, 0.9), 0)"
        for feature in SENDER_FEATURES
    )
    new_sender_defaults = (
        sender_stats.filter("past_messages > 0").selectExpr(*p90_exprs).first()
    )

    expected = {
        feature: F.expr(
            f"if(past_messages > 0, past_{feature}, {default}) * {period_ratio}D + 1"
        )
        for feature, default in zip(SENDER_FEATURES, new_sender_defaults)
    }
    # For a new sender, every recipient is a first-time recipient.
    is_new = F.col("past_messages") == 0
    expected["strangers"] = F.when(is_new, expected["messages"]).otherwise(
        expected["strangers"]
    )
    scores = {
        feature: _poisson_deviance_score(F.col(feature), _TOLERANCE * expected[feature])
        for feature in SENDER_FEATURES
    }
    score = F.greatest(*scores.values())
    reasons = (
        F.when(scores[feature] > threshold, feature) for feature in SENDER_FEATURES
    )
    return sender_stats.filter("messages > 0").select(
        "sender",
        *SENDER_FEATURES,
        expected["messages"].alias("expected_messages"),
        score.alias("score"),
        (score > threshold).alias("is_runaway"),
        F.concat_ws(",", *reasons).alias("reasons"),
    )


def _compute_sender_features(messages: DataFrame) -> DataFrame:
    """Compute sender features, pre-aggregating by recipient and id to avoid skew on hot senders."""
    dimensions = ("msg_to", "msg_id")
    counts_df = messages.groupingSets(
        [["sender", dim] for dim in dimensions], "sender", *dimensions
    ).agg(F.expr("count_if(recent) AS now"), F.expr("count_if(NOT recent) AS before"))
    by_recipient = "FILTER (WHERE msg_id IS NULL)"
    by_id = "FILTER (WHERE msg_to IS NULL)"
    agg_exprs = (
        f"sum(now) {by_recipient} AS messages",
        f"sum(before) {by_recipient} AS past_messages",
        f"max(now) {by_recipient} AS to_one_recipient",
        f"max(before) {by_recipient} AS past_to_one_recipient",
        f"sum(greatest(now - 1, 0)) {by_id} AS retries",
        f"sum(greatest(before - 1, 0)) {by_id} AS past_retries",
        f"count_if(before = 0) {by_recipient} AS strangers",
        f"count_if(before = 1) {by_recipient} AS past_strangers",
    )
    return counts_df.groupBy("sender").agg(*map(F.expr, agg_exprs))


def _period_length_ratio(messages: DataFrame) -> float:
    """Return the ratio of recent to baseline period duration, excluding outlier timestamps."""
    duration_expr = "percentile_approx(second, 0.99) - percentile_approx(second, 0.01)"
    durations = dict(messages.groupBy("recent").agg(F.expr(duration_expr)).collect())
    return (
        durations[True] / durations[False]
        if durations.get(True) and durations.get(False)
        else 1.0
    )


def _poisson_deviance_score(observed: Column, expected: Column) -> Column:
    """Return the square root of the Poisson deviance if ``observed > expected``, otherwise zero."""
    deviance = 2 * (observed * F.log(observed / expected) - observed + expected)
    return F.when(
        observed > expected, F.sqrt(F.greatest(deviance, F.lit(0.0)))
    ).otherwise(0.0)

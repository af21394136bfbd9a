"""Small statistical models fitted on fixed-size Spark aggregates."""

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import HOUR, to_micros, period_index, utc_day
from logloom.workspace import materialize

HOURS_PER_WEEK = 168

# Half-life of a week's weight in the trend regression. With little more than one week of data,
# the floor on the variance of the week index shrinks the slope toward zero.
_HALF_LIFE_WEEKS = 26
_MIN_WEEK_VARIANCE = 0.2

# Ages outside [0, MAX_AGE] are treated as outliers and share the bucket MAX_AGE + 1.
MAX_AGE = 119
_AGE_WEIGHTS = (1 / 3, 2 / 3, 1, 2 / 3, 1 / 3)
_PRIOR_EXAMPLES = 10

# SQL expressions for the features that indicate a runaway client, keyed by reported name.
_SENDER_FEATURES = {
    "volume": "messages",
    "burst": "peak_hour_messages",
    "retries": "messages / (messages - retries)",
    "fan_out": "recipients",
    "hammering": "messages / recipients",
}
# Standard deviation floor (natural log scale). Avoids false positives on near-constant features.
_MIN_SPREAD = 0.35


def forecast_traffic(log_df: DataFrame) -> DataFrame:
    """Return actual and forecast record counts for the log's last 168 hours.

    The forecast fits a trend to all earlier weekly totals and distributes it by hour of week.
    """
    hourly_counts = materialize(
        log_df.filter("created_at IS NOT NULL")
        .groupBy(period_index("created_at", HOUR).alias("hour_no"))
        .agg(F.count("*").alias("actual_records"))
    )
    last_hour = hourly_counts.agg(F.max("hour_no")).first()[0]
    start, end = (
        (0, 0) if last_hour is None else (last_hour + 1 - HOURS_PER_WEEK, last_hour + 1)
    )

    history = hourly_counts.filter(F.col("hour_no") < start).selectExpr(
        f"floor((hour_no - {start}) / {HOURS_PER_WEEK}) AS week_no",
        f"pmod(hour_no - {start}, {HOURS_PER_WEEK}) AS slot",
        "actual_records AS records",
    )
    history = materialize(_replace_spikes(history))
    shares = _hourly_shares(history, first_hour_of_day=start % 24)
    forecast = _next_weekly_total(history, shares) * shares

    horizon = log_df.sparkSession.range(start, end, numPartitions=1).toDF("hour_no")
    return horizon.join(hourly_counts, "hour_no", "left").select(
        F.timestamp_micros(F.col("hour_no") * to_micros(HOUR)).alias("hour_start"),
        F.expr("coalesce(actual_records, 0) AS actual_records"),
        _lookup_by_index(forecast, F.col("hour_no") - start).alias("forecast_records"),
    )


def _replace_spikes(history: DataFrame) -> DataFrame:
    """Replace counts far above the baseline for their week and hour of week with that baseline."""
    level_expr = "median(records) OVER (PARTITION BY week_no) AS level"
    baseline_expr = "level * median(records / level) OVER (PARTITION BY slot) AS usual"
    cleaned_expr = (
        "if(records > 2 * usual + 5 * sqrt(usual + 1), usual, records) AS records"
    )
    baseline_df = history.selectExpr("*", level_expr).selectExpr("*", baseline_expr)
    return baseline_df.selectExpr("week_no", "slot", cleaned_expr)


def _hourly_shares(history: DataFrame, first_hour_of_day: int) -> np.ndarray:
    """Estimate each hour's share of weekly traffic.

    Averages the observed hour-of-week share, which is noisy, with the smoother product of the
    day-of-week and hour-of-day shares.
    """
    slot_totals = np.zeros(HOURS_PER_WEEK)
    for slot, record_count in history.groupBy("slot").sum("records").collect():
        slot_totals[slot] = record_count
    observed = np.roll(
        slot_totals / max(slot_totals.sum(), 1), first_hour_of_day
    ).reshape(7, 24)
    smoothed = np.outer(observed.sum(axis=1), observed.sum(axis=0))
    return np.roll(((observed + smoothed) / 2).ravel(), -first_hour_of_day)


def _next_weekly_total(history: DataFrame, shares: np.ndarray) -> float:
    """Predict the total for week 0 by weighted linear regression on all earlier weekly totals.

    A log may start mid-week, so each total is extrapolated from the week's first busy hour onward.
    Weeks are weighted by record count, coverage and recency, so that a few outlier timestamps
    cannot distort the fit.
    """
    weighted_median = (
        "percentile(records, 0.5, bigint(ceil(records))) OVER (PARTITION BY week_no)"
    )
    weekly_totals = (
        history.selectExpr("*", f"4 * records >= {weighted_median} AS busy")
        .selectExpr(
            "*", "min(if(busy, slot, NULL)) OVER (PARTITION BY week_no) AS opening"
        )
        .groupBy(
            "week_no",
            _lookup_by_index(shares[::-1].cumsum()[::-1], F.col("opening")).alias(
                "seen"
            ),
        )
        .agg(F.expr("sum(if(slot >= opening, records, 0)) AS records"))
        .selectExpr(
            "week_no AS x",
            "records / seen AS y",
            f"records * seen * pow(2, week_no / {_HALF_LIFE_WEEKS}) AS weight",
        )
    )
    terms = ("x", "y", "x * x", "x * y")
    mean_exprs = (f"try_divide(sum(weight * {term}), sum(weight))" for term in terms)
    x, y, xx, xy = (
        mean or 0.0 for mean in weekly_totals.selectExpr(*mean_exprs).first()
    )
    slope = (xy - x * y) / max(xx - x * x, _MIN_WEEK_VARIANCE)
    return max(y - slope * x, 0.0)


def fit_key_growth(
    df: DataFrame, group: str, key: str, growth_factor: float = 10.0
) -> DataFrame:
    """Fit a power law of cumulative distinct keys against cumulative records, per group, by day.

    ``predicted_keys`` is the prediction at ``growth_factor`` times the current record count.
    """
    dated_df = df.filter("created_at IS NOT NULL").select(
        group, key, utc_day("created_at").alias("day")
    )
    # Compute daily record counts and each key's first-seen day in a single pass.
    daily_counts = (
        dated_df.groupingSets([[group, key], [group, "day"]], group, key, "day")
        .agg(F.min("day").alias("first_day"), F.count("*").alias("records"))
        .groupBy(group, "first_day")
        .agg(
            F.expr("sum(records) FILTER (WHERE day IS NOT NULL) AS records"),
            F.expr("count_if(day IS NULL) AS new_keys"),
        )
    )
    cumulative_window = Window.partitionBy(group).orderBy("first_day")
    points = daily_counts.select(
        group,
        F.log(F.sum("records").over(cumulative_window)).alias("x"),
        F.log(F.sum("new_keys").over(cumulative_window)).alias("y"),
    )
    intercept = F.regr_intercept("y", "x")
    exponent = F.regr_slope("y", "x")
    return points.groupBy(group).agg(
        F.count("*").alias("day_count"),
        intercept.alias("intercept"),
        exponent.alias("exponent"),
        F.exp(intercept + exponent * (F.max("x") + float(np.log(growth_factor)))).alias(
            "predicted_keys"
        ),
    )


def fit_flag_by_age(training_df: DataFrame) -> np.ndarray:
    """Estimate P(``is_qa_automation``) for each age, followed by out-of-range and null ages.

    Counts are smoothed across neighbouring ages and shrunk toward the decade's rate, more strongly
    for ages with few examples. Decade rates are shrunk toward the overall rate in the same way.
    """
    totals, positives = np.zeros((2, MAX_AGE + 3))
    bucket_counts = training_df.groupBy(_age_bucket()).agg(
        F.count("*"), F.count_if("is_qa_automation")
    )
    for bucket, total_count, positive_count in bucket_counts.collect():
        totals[bucket], positives[bucket] = total_count, positive_count

    def smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior: np.ndarray | float
    ) -> np.ndarray:
        return (successes + _PRIOR_EXAMPLES * prior) / (trials + _PRIOR_EXAMPLES)

    overall_rate = (positives.sum() + 1) / (totals.sum() + 2)
    age_counts = np.stack([positives, totals])[:, : MAX_AGE + 1]
    decade_rates = smoothed_rate(
        *age_counts.reshape(2, -1, 10).sum(axis=2), overall_rate
    ).repeat(10)
    smoothed_counts = (
        np.convolve(counts, _AGE_WEIGHTS, mode="same") for counts in age_counts
    )
    return np.concatenate(
        [
            smoothed_rate(*smoothed_counts, decade_rates),
            smoothed_rate(positives[-2:], totals[-2:], overall_rate),
        ]
    )


def score_flag_by_age(subscribers: DataFrame, probabilities: np.ndarray) -> DataFrame:
    """Add a ``probability`` column using a model from :func:`fit_flag_by_age`."""
    return subscribers.withColumn(
        "probability", _lookup_by_index(probabilities, _age_bucket())
    )


def flag_abnormal_senders(messages: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return per-sender statistics with an anomaly ``score``, the highest z-score of any feature.

    Z-scores are computed on log-transformed features, relative to the median sender. Standard
    deviations are estimated from quantiles, which are robust to runaway senders.
    ``reasons`` lists the features above the threshold.
    """
    sender_stats = materialize(_sender_behaviour(messages))
    quantiles = sender_stats.selectExpr(
        *(
            f"percentile_approx(ln({feature_expr}), array(0.5, 0.9))"
            for feature_expr in _SENDER_FEATURES.values()
        )
    ).first()

    scores = {}
    for (name, feature_expr), feature_quantiles in zip(
        _SENDER_FEATURES.items(), quantiles
    ):
        median, p90 = feature_quantiles or (0.0, 0.0)
        stddev = max((p90 - median) / NormalDist().inv_cdf(0.9), _MIN_SPREAD)
        scores[name] = (F.expr(f"ln({feature_expr})") - median) / stddev
    reasons = (F.when(score > threshold, name) for name, score in scores.items())
    return sender_stats.withColumn("score", F.greatest(*scores.values())).withColumns(
        {
            "is_abnormal": F.col("score") > threshold,
            "reasons": F.concat_ws(",", *reasons),
        }
    )


def _sender_behaviour(messages: DataFrame) -> DataFrame:
    dimensions = ("msg_id", "msg_to", "hour_no")
    sent_df = messages.select(
        F.col("msg_from").alias("sender"),
        *dimensions[:2],
        period_index("created_at", HOUR).alias("hour_no"),
    )
    return (
        sent_df.groupingSets(
            [["sender", dim] for dim in dimensions], "sender", *dimensions
        )
        .count()
        .groupBy("sender")
        .agg(
            F.expr("sum(if(msg_id IS NULL, 0, count)) AS messages"),
            F.expr("sum(if(msg_id IS NULL, 0, count - 1)) AS retries"),
            F.count("msg_to").alias("recipients"),
            F.expr("max(if(hour_no IS NULL, 0, count)) AS peak_hour_messages"),
        )
    )


def _age_bucket() -> Column:
    return F.expr(f"""CASE
        WHEN age BETWEEN 0 AND {MAX_AGE} THEN age
        WHEN age IS NOT NULL THEN {MAX_AGE + 1}
        ELSE {MAX_AGE + 2} END""")


def _lookup_by_index(values: np.ndarray, index: Column) -> Column:
    literals = ", ".join(f"{value!r}D" for value in values.tolist())
    return F.get(F.expr(f"array({literals})"), index.cast("int"))

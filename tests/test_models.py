"""Test sketches on inputs too large for exact results, and models on data with known patterns."""

import pytest
from pyspark.sql import functions as F

from logloom.operators import models, sketches
from logloom.operators.runaways import detect_runaway_senders
from tests.support.tables import collect_sorted_rows


@pytest.fixture
def keys(spark):
    """Return 200,000 records where three keys make up 30%, 1% and 0.4%, and the rest are unique."""
    key_expr = """CASE WHEN id % 1000 < 300 THEN '' WHEN id % 1000 < 310 THEN 'warm'
        WHEN id % 1000 < 314 THEN 'mild' ELSE string(id) END"""
    return spark.range(200_000).selectExpr("'all' AS store", f"{key_expr} AS key_text")


def test_approx_distinct_is_within_tolerance_and_ignores_duplicates(keys):
    ((_, _, estimate),) = collect_sorted_rows(
        sketches.approx_distinct_keys(keys, ["store"], "key_text")
    )
    duplicated_df = keys.union(keys).repartition(3)
    assert collect_sorted_rows(
        sketches.approx_distinct_keys(duplicated_df, ["store"], "key_text")
    ) == [("all", 400_000, estimate)]
    assert estimate == pytest.approx(137_203, rel=0.03)


def test_finds_keys_above_frequency_threshold(keys):
    approx_counts = dict(
        collect_sorted_rows(
            sketches.find_frequent_keys(keys, ["store"], "key_text", 0.0075),
            "key_text",
            "approx_records",
        )
    )
    assert approx_counts == pytest.approx({"": 60_000, "warm": 2_000}, abs=200)


def test_count_min_sketch_has_bounded_size_and_never_undercounts(keys):
    sketch_df = sketches.count_min_sketch(keys)
    assert sketch_df.count() <= sketches.COUNT_MIN_DEPTH * sketches.COUNT_MIN_WIDTH
    comparison_df = sketches.estimate_counts(keys, sketch_df).join(
        keys.groupBy("key_text").count(), "key_text"
    )
    min_error, max_error = comparison_df.selectExpr(
        "min(approx_count - count)", "max(approx_count - count)"
    ).first()
    assert 0 <= min_error and max_error <= 200


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    keys_df = spark.range(100_000).selectExpr(
        "md5(string(id)) AS key", "id < 50000 AS is_stored"
    )
    sketches.save_bloom_filter(keys_df.filter("is_stored"), "key", str(tmp_path))
    probed_df = sketches.probe_bloom_filter(keys_df, "key", str(tmp_path)).join(
        keys_df, "key"
    )
    hit_rates = dict(
        collect_sorted_rows(
            probed_df.groupBy("is_stored").agg(F.expr("avg(int(maybe_stored))"))
        )
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.01
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 50_000 * 4


def test_forecast_follows_trend_without_leaking_holdout_data(spark):
    def run_forecast(last_week_factor):
        records_per_hour = (
            f"if(id < 504, 1 + id div 168, {last_week_factor}) * if(id % 24 < 12, 1, 5)"
        )
        traffic_df = spark.range(672).selectExpr(
            "timestamp_seconds(id * 3600) AS created_at",
            f"explode(sequence(1, {records_per_hour}))",
        )
        return collect_sorted_rows(models.forecast_traffic(traffic_df))

    on_trend = run_forecast(last_week_factor=4)
    off_trend = run_forecast(last_week_factor=1)
    assert [row[2] for row in on_trend] == pytest.approx([row[1] for row in on_trend])
    assert [row[2] for row in off_trend] == [row[2] for row in on_trend]


def test_forecast_uses_full_history(spark):
    def get_mean_forecast(early_factor):
        explode_expr = f"explode(sequence(1, if(id < 6 * 168, 2 * {early_factor}, 6)))"
        traffic_df = spark.range(1848).selectExpr(
            "timestamp_seconds(id * 3600) AS created_at", explode_expr
        )
        return (
            models.forecast_traffic(traffic_df)
            .agg(F.avg("forecast_records"))
            .first()[0]
        )

    assert get_mean_forecast(early_factor=3) == pytest.approx(6)
    assert get_mean_forecast(early_factor=1) > 6.5


def test_forecast_handles_midweek_start_and_outlier_timestamps(spark):
    steady_df = spark.range(500_100, 500_000 + 5 * 168).selectExpr(
        "id", "explode(sequence(1, 20))"
    )
    hours_df = steady_df.select("id").union(spark.sql("VALUES 0L, 499900L, 500050L"))
    traffic_df = hours_df.selectExpr("timestamp_seconds(id * 3600) AS created_at")
    mean_forecast = (
        models.forecast_traffic(traffic_df).agg(F.avg("forecast_records")).first()[0]
    )
    assert mean_forecast == pytest.approx(20, rel=0.05)


def test_forecast_ignores_one_off_spike(spark):
    explode_expr = "explode(sequence(1, if(id = 200, 5000, 4)))"
    traffic_df = spark.range(672).selectExpr(
        "timestamp_seconds(id * 3600) AS created_at", explode_expr
    )
    forecast = collect_sorted_rows(
        models.forecast_traffic(traffic_df), "forecast_records"
    )
    assert [records for (records,) in forecast] == pytest.approx([4] * 168)


@pytest.fixture
def sending(spark):
    def make_messages(
        count, sender_expr, msg_id_expr, recipient_expr, interval_seconds
    ):
        return spark.range(count).selectExpr(
            f"string({sender_expr}) AS msg_from",
            f"string({msg_id_expr}) AS msg_id",
            f"string({recipient_expr}) AS msg_to",
            f"timestamp_seconds(id * {interval_seconds}) AS created_at",
        )

    return make_messages


def test_flags_only_senders_deviating_from_own_baseline_as_runaways(sending):
    def make_baseline(count, seed):
        sender_expr = f"if(id % 10 = 0, 'service', string(pmod(hash(id, {seed}), 300)))"
        return sending(
            count, sender_expr, "id", f"if(id % 10 = 0, hash(id, {seed}), id % 7)", 300
        )

    recent_df = (
        make_baseline(2000, seed=2)
        .union(sending(60, "1", "-id", "0", 10))
        .union(sending(10, "2", "-1", "id % 7", 3600))
        .union(sending(18, "3", "-id", "100 + id", 3600))
        .union(sending(6, "'newcomer'", "-id", "id", 3600))
    )
    flagged_df = detect_runaway_senders(make_baseline(8000, seed=1), recent_df).filter(
        "is_runaway"
    )
    assert collect_sorted_rows(flagged_df, "sender", "reasons") == [
        ("1", "messages,to_one_recipient"),
        ("2", "retries"),
        ("3", "strangers"),
    ]


def test_flags_abnormal_senders_with_reasons(sending):
    messages_df = (
        sending(2000, "pmod(hash(id), 200)", "id", "id % 7", 600)
        .union(sending(10, "'stuck'", "0", "id % 5", 7200))
        .union(sending(10, "'hasty'", "id", "id % 5", 1))
        .union(sending(900, "'spammer'", "id", "id", 7200))
    )
    flagged_df = models.flag_abnormal_senders(messages_df).filter("is_abnormal")
    assert collect_sorted_rows(flagged_df, "sender", "reasons") == [
        ("hasty", "burst"),
        ("spammer", "volume,fan_out"),
        ("stuck", "retries"),
    ]

"""Tests for deduplication with expiry on hot keys, across a range of timestamp patterns."""

import random
from datetime import timedelta
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logloom.operators import expiry
from logloom.workspace import Scratch
from tests.support.tables import DAY, HOUR, MINUTE, collect_sorted_rows

RECORDS_PER_KEY = 30_000


def generate_timestamp_scenarios():
    rng = random.Random(7)
    regular_times = [
        n * 10 * DAY // RECORDS_PER_KEY - DAY for n in range(RECORDS_PER_KEY)
    ]
    irregular_times = sorted(rng.randrange(10 * DAY) for _ in regular_times)
    expiry_boundary_times = [1, DAY, DAY + 2]
    return {
        "steady": regular_times,
        "uneven": irregular_times,
        "jittery": [
            ts + rng.randrange(-9 * MINUTE, 9 * MINUTE) for ts in regular_times
        ],
        "wild": [
            ts + (rng.random() < 0.01) * rng.randrange(-DAY, DAY)
            for ts in regular_times
        ],
        "whole minutes": [ts // MINUTE * MINUTE for ts in regular_times],
        "office hours": [
            ts for ts in regular_times if ts % DAY < 8 * HOUR and ts // DAY != 4
        ],
        "pausing after a pass": expiry_boundary_times
        + [ts for ts in irregular_times if ts > 36 * HOUR],
        "stopped": [DAY] * RECORDS_PER_KEY,
        "backward": regular_times[::-1],
        "quiet": irregular_times[::500],
    }


@pytest.mark.parametrize(("wait", "steps"), [(DAY, 4), (20 * DAY, 0)])
def test_dedup_matches_sequential_reference_in_few_iterations(
    spark, monkeypatch, wait, steps
):
    rows = [
        (key, n, ts)
        for key, timestamps in generate_timestamp_scenarios().items()
        for n, ts in enumerate(timestamps)
    ]
    expected, last_emitted = [], {}
    for key, offset, ts in rows:
        if key not in last_emitted or ts >= last_emitted[key] + wait:
            expected.append((key, offset))
            last_emitted[key] = ts

    follow_spy = Mock(wraps=expiry._follow)
    monkeypatch.setattr(expiry, "_follow", follow_spy)
    table = pa.table(dict(zip(["key_text", "offset_no", "created_at"], zip(*rows))))
    events_df = spark.createDataFrame(table).withColumns(
        {"partition_no": F.lit(0), "created_at": F.timestamp_micros("created_at")}
    )
    with Scratch(spark) as scratch:
        deduped_df = expiry.dedup_with_expiry(
            events_df, timedelta(microseconds=wait), scratch
        )
        assert collect_sorted_rows(deduped_df, "key_text", "offset_no") == sorted(
            expected
        )
        assert follow_spy.call_count == 2 * steps + 1


def create_events_df(spark, rows):
    schema = "key_text STRING, partition_no BIGINT, offset_no BIGINT, created_at BIGINT"
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.withColumn("created_at", F.timestamp_micros("created_at"))


def run_dedup_with_expiry(spark, rows, last_passed=None):
    if last_passed is not None:
        state_rows = [(key, None, None, ts) for key, ts in last_passed.items()]
        last_passed = create_events_df(spark, state_rows).select(
            "key_text", "created_at"
        )
    with Scratch(spark) as scratch:
        deduped_df = expiry.dedup_with_expiry(
            create_events_df(spark, rows), timedelta(1), scratch, last_passed
        )
        return collect_sorted_rows(deduped_df, "key_text", "partition_no", "offset_no")


def test_iterations_process_only_unresolved_records(spark, monkeypatch):
    timestamps_by_key = {
        "rare": [n * DAY for n in range(100)],
        "late": [-n * HOUR for n in range(100)],
        "bursts": [n // 4 * 2 * DAY + n % 4 * MINUTE for n in range(100)],
        "busy": [n * 12 * HOUR for n in range(5)],
    }
    input_counts, original_follow = [], expiry._follow

    def follow_spy(rows_df, links_df, *args):
        input_counts.append((rows_df.count(), links_df.count()))
        return original_follow(rows_df, links_df, *args)

    monkeypatch.setattr(expiry, "_follow", follow_spy)
    rows = [
        (key, 0, n, ts)
        for key in timestamps_by_key
        for n, ts in enumerate(timestamps_by_key[key])
    ]
    assert len(run_dedup_with_expiry(spark, rows)) == 100 + 1 + 25 + 3
    assert max(link_count for _, link_count in input_counts) <= len(
        timestamps_by_key["busy"]
    )
    assert max(row_count for row_count, _ in input_counts[1:]) <= len(
        timestamps_by_key["busy"]
    )


def test_handles_nulls_duplicates_and_prior_state_across_partitions(spark, as_if_large):
    rng = random.Random(11)
    keys = [None, "", *"aaaaaaaabbbbcdefgh"]
    rows = []
    for n in range(900):
        ts = (n // 3 + rng.randrange(-4, 5)) * 6 * HOUR + rng.randrange(-1, 2)
        row = (rng.choice(keys), n // 300, n % 300, None if rng.random() < 0.05 else ts)
        rows += [row] * rng.choice([1, 1, 2])
    last_passed = {
        "a": -12 * HOUR,
        "b": 9 * DAY,
        "c": -5 * DAY,
        "d": 999 * DAY,
        "gone": 0,
    }

    expected, last_emitted = set(), dict(last_passed)
    for key, *position, ts in rows:
        if None not in (key, ts) and (
            key not in last_emitted or ts >= last_emitted[key] + DAY
        ):
            expected.add((key, *position))
            last_emitted[key] = ts
    assert run_dedup_with_expiry(spark, rows, last_passed) == sorted(
        r[:3] for r in rows if r[:3] in expected
    )


@pytest.mark.parametrize("rows", [[], [(None, 0, 0, DAY), ("a", 0, 1, None)]])
def test_returns_no_rows_without_valid_records(spark, rows):
    assert run_dedup_with_expiry(spark, rows, last_passed={}) == []


def test_expiry_interval_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        expiry.dedup_with_expiry(spark.range(0), timedelta(0), Scratch(spark))

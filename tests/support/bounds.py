"""Error-bound and invariant checks for approximate or non-deterministic queries.

Each check is named after the query it validates and takes the input tables and the result rows.
"""

import math
from collections import Counter
from statistics import fmean

from tests.support import naive, wire
from tests.support.tables import DAY, HOUR, assert_same_rows, group_by


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(3, 0.05 * exact)


def approx_name_counts(data, rows):
    exact_counts = naive.key_counts(data, "names")
    total = len(data.people)
    expected_names = {
        (name,) for _, name in naive.lookups_of_kind(data, "name") if name is not None
    }
    assert_same_rows((row[:1] for row in rows), expected_names)
    assert all(exact_counts[name] <= count <= total for name, count in rows)
    assert sum(
        count - exact_counts[name] <= total / 1000 for name, count in rows
    ) >= int(0.99 * len(rows))


def approx_state_size(data, rows):
    assert [row[0] for row in rows] == ["anagrams", "names", "people"]
    for store, record_count, estimated_entries in rows:
        exact_counts = naive.key_counts(data, store)
        assert record_count == exact_counts.total()
        assert is_within_tolerance(estimated_entries, len(exact_counts)) and bool(
            estimated_entries
        ) == bool(exact_counts)


def hot_state_keys(data, rows):
    for store in naive.store_keys(data):
        exact_counts = naive.key_counts(data, store)
        total, store_rows = exact_counts.total(), [
            row[1:] for row in rows if row[0] == store
        ]
        assert {key for key in exact_counts if exact_counts[key] >= total / 100} <= {
            row[0] for row in store_rows
        }
        for key, record_count, estimate in store_rows:
            assert record_count == total
            assert abs(estimate - exact_counts[key]) <= total / 200 <= exact_counts[key]


def approx_weekly_senders(data, rows):
    day_senders = [
        (r.created_at // DAY, r.fields[1])
        for r in data.messages
        if r.created_at is not None
    ]
    daily_counts = Counter(day for day, _ in day_senders)
    assert [row[:2] for row in rows] == [
        (naive.day_of(day * DAY), daily_counts[day]) for day in sorted(daily_counts)
    ]
    for end_day, (_, _, daily, weekly) in zip(sorted(daily_counts), rows):
        assert is_within_tolerance(
            daily, len({sender for day, sender in day_senders if day == end_day})
        )
        assert is_within_tolerance(
            weekly,
            len(
                {sender for day, sender in day_senders if end_day - 7 < day <= end_day}
            ),
        )


def stored_id_filter(data, rows):
    assert [row[0] for row in rows] == sorted({r.id for r in data.messages})
    assert all(might_contain for key, might_contain in rows if key in data.stored)
    absent_key_results = [
        might_contain for key, might_contain in rows if key not in data.stored
    ]
    assert sum(absent_key_results) <= 0.02 * len(absent_key_results) + 5


def delivery_receipts(data, rows):
    requests_by_partition = group_by(
        data.accepted, lambda request: wire.get_partition_for_key(request.fields[0], 8)
    )
    expected = (
        (request.request_id, request.fields[0], naive.TOPIC, partition, offset)
        for partition, requests in requests_by_partition.items()
        for offset, request in enumerate(requests)
    )
    assert_same_rows((row[:5] for row in rows), expected)
    assert None not in (row[5] for row in rows)


def relay_message_log(data, rows):
    assert [(*row[:2], *row[4:]) for row in rows] == [
        (*r.position, *naive.hex_key_value(r)) for r in data.message_log
    ]
    for row, r in zip(rows, data.message_log):
        assert r.key is None or row[2] == wire.get_partition_for_key(r.key, 8)
    for partition_rows in group_by(rows, lambda row: row[2]).values():
        assert [row[3] for row in partition_rows] == list(range(len(partition_rows)))


def post_redelivery_after_crash(data, rows):
    non_tombstones = [r for r in data.message_log if r.verdict != "tombstone"]
    assert [(row[:2], row[5] or "ok") for row in rows] == [
        (r.position, r.verdict) for r in non_tombstones
    ]
    assert all(row[2:5] == (0, None, None) for row in rows if row[5])
    outcomes = {row[2:5] for row in rows if not row[5]}
    assert outcomes == ({(1, 201, False), (2, 201, True)} if rows else set())


def log_traffic_forecast(data, rows):
    counts = Counter(
        timestamp // HOUR for timestamp in naive.non_null_timestamps(data.person_log)
    )
    horizon = range(max(counts) - 167, max(counts) + 1) if counts else ()
    assert [row[:2] for row in rows] == [
        (hour * HOUR, counts[hour]) for hour in horizon
    ]
    assert all(0 <= row[2] < math.inf for row in rows)
    if all(
        sum(counts[hour - 168 * lag_weeks] for hour in horizon) >= 1000
        for lag_weeks in (1, 2, 3)
    ):
        seasonal_naive_sse = sum(
            (counts[hour] - counts[hour - 168]) ** 2 for hour in horizon
        )
        forecast_sse = sum((actual - forecast) ** 2 for _, actual, forecast in rows)
        assert forecast_sse <= 0.9 * seasonal_naive_sse


def subscriber_flag_model(data, rows):
    expected = [(s.subscriber_id, s.age, s.is_qa_automation) for s in data.subscribers]
    assert_same_rows((row[:3] for row in rows), expected)
    assert all(0 <= row[3] <= 1 for row in rows)
    assert len({(row[1], row[3]) for row in rows}) == len({row[1] for row in rows})

    examples = [r.fields[2:] for r in data.subscriber_log if r.verdict == "ok"]
    held_out = [row[1:] for row in rows if row[2] is not None]
    if min(len(examples), len(held_out)) >= 1000:
        base_rate = fmean(flag for _, flag in examples)
        age_buckets = group_by(examples, lambda example: example[0] // 10)
        bucket_rates = {
            bucket: fmean(flag for _, flag in group)
            for bucket, group in age_buckets.items()
        }
        baseline_brier_score = fmean(
            (bucket_rates.get(age and age // 10, base_rate) - flag) ** 2
            for age, flag, _ in held_out
        )
        assert (
            fmean((probability - flag) ** 2 for _, flag, probability in held_out)
            <= 1.03 * baseline_brier_score
        )


def abnormal_senders(data, rows):
    expected = []
    for sender, messages in group_by(data.messages, lambda r: r.fields[1]).items():
        hourly_counts = Counter(
            timestamp // HOUR for timestamp in naive.non_null_timestamps(messages)
        )
        retries = len(messages) - len({r.id for r in messages})
        recipients = len({r.fields[2] for r in messages})
        expected.append(
            (
                sender,
                len(messages),
                retries,
                recipients,
                max(hourly_counts.values(), default=0),
            )
        )
    assert_same_rows((row[:5] for row in rows), expected)
    assert all(is_abnormal == bool(reasons) for *_, is_abnormal, reasons in rows)
    if len(rows) >= 100:
        assert max(rows, key=lambda row: row[1])[6]
        assert sum(row[6] for row in rows) <= 0.05 * len(rows)


def runaway_senders(data, rows):
    recent_messages = (r for r in data.recent_message_log if r.verdict == "ok")
    expected = []
    known_pairs = {r.fields[1:3] for r in data.messages}
    for sender, messages in group_by(recent_messages, lambda r: r.fields[1]).items():
        pair_counts = Counter(r.fields[1:3] for r in messages)
        retries = len(messages) - len({r.id for r in messages})
        new_recipients = len(pair_counts.keys() - known_pairs)
        expected.append(
            (sender, len(messages), max(pair_counts.values()), retries, new_recipients)
        )
    assert_same_rows((row[:5] for row in rows), expected)
    assert all(is_runaway == bool(reasons) for *_, is_runaway, reasons in rows)
    if len(rows) >= 100:
        flagged = {row[0]: row[1] for row in rows if row[-2]}
        service_sender, _ = naive.most_common(
            Counter(r.fields[1] for r in data.messages)
        )
        assert service_sender not in flagged and len(flagged) <= 0.15 * len(rows)
        assert sum(flagged.values()) >= 0.4 * sum(row[1] for row in rows)

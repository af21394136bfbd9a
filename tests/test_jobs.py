"""Tests for the streaming jobs on small inputs. All records are synthetic."""

import re
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logloom.batch.intake import rejected_lines_table, rejected_requests_table
from logloom.operators.avro_logs import decode_avro_log
from logloom.operators.counts import restore_counts
from logloom.operators.formats import decode_count_log, decode_string_log
from logloom.operators.search import lookup_message
from logloom.schemas import MESSAGE, PERSON, REQUEST_SCHEMA
from logloom.sinks.message_store import InsertOnlyStore, message_upsert_table
from logloom.sources.avro_source import AvroSource
from logloom.sources.landing import LandedLines, LandedTable
from logloom.sources.logs import ParquetLog
from logloom.streaming import (
    correlating,
    counting,
    deduplicating,
    ingest,
    loading,
    replay,
    state,
    transforms,
)
from logloom.streaming.runner import await_queries
from tests.support.samples import (
    REGISTRY,
    START_MICROS,
    build_arrow_table,
    land,
    message,
    person,
    record,
    request,
)
from tests.support.tables import MINUTE, collect_sorted_rows

SINGLE_FILE_TRIGGER_OPTIONS = {"maxFilesPerTrigger": "1"}


@pytest.fixture
def log_of(at):
    """Return a factory that writes each list of records as one batch of the source log."""

    def write_source_log(*batches):
        for batch in batches:
            land(at("source"), batch)
        return ParquetLog(at("source"), options=SINGLE_FILE_TRIGGER_OPTIONS)

    return write_source_log


@pytest.fixture
def avro_of(log_of, at):
    return lambda *batches: AvroSource(log_of(*batches), REGISTRY, at("quarantine"))


@pytest.fixture
def sink(spark, at):
    return ParquetLog(at("sink"), "out").create(spark)


def read_person_rows(spark, log):
    return collect_sorted_rows(
        decode_avro_log(log.read(spark), PERSON, REGISTRY), "key_text", *PERSON.columns
    )


@pytest.mark.parametrize(
    ("emit", "published"), [("each", [1, 2, 3]), ("latest", [2, 3])]
)
def test_anagram_counts_update_changelog_and_state_store(
    spark, at, log_of, sink, emit, published
):
    source = log_of(
        [record(0, None, "magic"), record(1, None, "cigma")], [record(2, "k", "ma gic")]
    )
    await_queries(
        counting.count_anagrams(spark, source, sink, at("checkpoint"), "words", emit)
    )

    changelog_df = decode_count_log(sink.read(spark))
    assert collect_sorted_rows(changelog_df, "offset_no", "count_value") == list(
        enumerate(published)
    )
    assert collect_sorted_rows(
        state.read_stored_counts(spark, at("checkpoint"), "words")
    ) == [("acgim", 3)]
    assert collect_sorted_rows(
        restore_counts(changelog_df), "key_text", "count_value"
    ) == [("acgim", 3)]


@pytest.mark.parametrize("emit", ["each", "latest"])
def test_name_counts_skip_tombstones_and_quarantine_corrupt_records(
    spark, at, avro_of, sink, emit
):
    source = avro_of(
        [
            person(0, "p1"),
            record(1, "p1", None),
            record(2, "p1", "junk"),
            person(3, "p2"),
        ]
    )
    await_queries(
        counting.count_names(spark, source, sink, at("checkpoint"), emit=emit)
    )
    assert collect_sorted_rows(
        state.read_stored_counts(spark, at("checkpoint"), "names")
    ) == [("Ann", 2)]
    assert set(collect_sorted_rows(sink.read(spark), "rec_key")) == {(b"Ann",)}
    assert collect_sorted_rows(
        source.quarantined(spark), "offset_no", "rec_value", "fault"
    ) == [(2, b"junk", "bad_header")]


def test_people_are_audited_before_uppercasing(spark, at, avro_of, sink):
    source = avro_of(
        [
            person(0, "id-1", "ann", "weiß", key="k"),
            record(1, "k", None),
            record(2, "k", "junk"),
        ]
    )
    await_queries(
        transforms.uppercase_people(spark, source, sink, at("audit"), at("checkpoint"))
    )
    assert read_person_rows(spark, sink) == [
        ("k", None, None, None),
        ("k", "ID-1", "ANN", "WEISS"),
    ]
    assert collect_sorted_rows(transforms.audit_table(at("audit")).read(spark)) == [
        (0, 0, "id-1 ann weiß")
    ]
    assert collect_sorted_rows(source.quarantined(spark), "offset_no") == [(2,)]


def test_tap_forwards_all_records_unchanged(spark, at, log_of, sink):
    records = [
        person(0, "p1"),
        record(1, b"\xff", None),
        record(2, None, "junk", at=None),
    ]
    await_queries(
        transforms.tap_people(
            spark, log_of(records), REGISTRY, sink, at("audit"), at("checkpoint")
        )
    )
    assert collect_sorted_rows(sink.read(spark)) == [
        ("out", *row[1:]) for row in records
    ]


def rewind_batch_timestamp(checkpoint, milliseconds):
    """Set the pending second batch's timestamp to ``milliseconds`` before the first batch's."""
    first_offset_file, second_offset_file = (
        Path(checkpoint, "offsets", name) for name in ("0", "1")
    )
    timestamp_pattern = r'(?<="batchTimestampMs":)\d+'
    rewound_ms = (
        int(re.search(timestamp_pattern, first_offset_file.read_text())[0])
        - milliseconds
    )
    second_offset_file.write_text(
        re.sub(timestamp_pattern, str(rewound_ms), second_offset_file.read_text())
    )
    for checksum_file in second_offset_file.parent.glob("*1.crc*"):
        checksum_file.unlink()


@pytest.mark.parametrize("clock_falls_by", [0, 1000])
def test_dedup_keeps_first_valid_person_across_restarts(
    spark, at, avro_of, sink, clock_falls_by
):
    source = avro_of(
        [person(2, "id-1", "Third", partition=1)],
        [person(1, "id-1", "Second", partition=1)],
        [person(0, "id-1", "First", partition=1, key="someone-else")],
    )
    await_queries(deduplicating.dedup_people(spark, source, sink, at("checkpoint")))

    source = avro_of([person(0, "id-1", "Later", partition=0), record(1, None, "junk")])
    strict_source = replace(source, strict=True)
    with pytest.raises(StreamingQueryException):
        await_queries(
            deduplicating.dedup_people(spark, strict_source, sink, at("checkpoint"))
        )
    rewind_batch_timestamp(
        state.store_location(at("checkpoint"), "people"), clock_falls_by
    )
    await_queries(deduplicating.dedup_people(spark, source, sink, at("checkpoint")))
    assert read_person_rows(spark, sink) == [("id-1", "id-1", "Second", "Lee")]
    assert collect_sorted_rows(
        state.read_stored_people(spark, at("checkpoint"), "people")
    ) == [("id-1", "Second", "Lee")]
    assert collect_sorted_rows(state.state_size(spark, at("checkpoint"), "people")) == [
        (1,)
    ]


@pytest.mark.parametrize(
    "job",
    [counting.count_names, deduplicating.dedup_people, deduplicating.throttle_people],
)
def test_strict_job_fails_on_first_undecodable_record(spark, at, log_of, sink, job):
    source = log_of(
        [person(0, "p1"), record(7, "p2", "junk"), record(4, "p3", b"\0\0\0\0\1")]
    )
    with pytest.raises(
        StreamingQueryException, match="bad_body at partition 0, offset 4"
    ):
        await_queries(
            job(
                spark, AvroSource(source, REGISTRY, strict=True), sink, at("checkpoint")
            )
        )
    assert sink.read(spark).isEmpty()

    await_queries(
        job(
            spark,
            AvroSource(source, REGISTRY, at("quarantine")),
            sink,
            at("checkpoint"),
        )
    )
    assert sink.read(spark).count() == 1


@pytest.mark.parametrize(
    ("job", "outputs"),
    [
        (counting.count_names, ["sink"]),
        (counting.count_anagrams, ["sink"]),
        (counting.count_names_hourly, ["table"]),
        (counting.sketch_names, ["table"]),
        (deduplicating.dedup_people, ["sink"]),
        (deduplicating.throttle_people, ["sink"]),
        (transforms.uppercase_people, ["sink", "audit"]),
        (loading.append_messages, ["store"]),
        (loading.insert_new_messages, ["store"]),
        (loading.insert_until_conflict, ["store"]),
        (correlating.track_conversations, ["table"]),
    ],
)
def test_micro_batch_is_read_once(spark, at, sink, job, outputs):
    records = [
        person(0, "p1"),
        person(1, "p1"),
        message(2, "m1"),
        record(3, "k", "junk"),
    ]
    source = ParquetLog(land(at("source"), records))
    if job is not counting.count_anagrams:
        source = AvroSource(source, REGISTRY, at("quarantine"))
    targets = (sink if name == "sink" else at(name) for name in outputs)
    query = job(spark, source, *targets, at("checkpoint"))
    await_queries(query)
    assert [progress.numInputRows for progress in query.recentProgress] == [4]


def test_undecodable_records_cannot_be_dropped_silently(sink):
    with pytest.raises(ValueError, match="quarantine"):
        AvroSource(sink, REGISTRY)


def test_state_store_is_missing_before_first_run_and_empty_without_input(
    spark, at, sink
):
    with pytest.raises(FileNotFoundError):
        state.read_stored_counts(spark, at("checkpoint"), "anagrams")
    await_queries(
        counting.count_anagrams(
            spark, ParquetLog(at("source")).create(spark), sink, at("checkpoint")
        )
    )
    assert (
        collect_sorted_rows(
            state.read_stored_counts(spark, at("checkpoint"), "anagrams")
        )
        == []
    )
    assert collect_sorted_rows(
        state.state_size(spark, at("checkpoint"), "anagrams")
    ) == [(0,)]


@pytest.mark.parametrize("by_partition", [False, True])
def test_chained_jobs_started_on_empty_logs_process_new_records(
    spark, at, sink, by_partition
):
    source = ParquetLog(at("source")).create(spark)
    intermediate_log = ParquetLog(at("between"), by_partition=by_partition).create(
        spark
    )
    queries = [
        transforms.uppercase_text(
            spark, source, intermediate_log, at("first"), "100 milliseconds"
        ),
        transforms.uppercase_text(
            spark, intermediate_log, sink, at("second"), "100 milliseconds"
        ),
    ]
    try:
        for offset, word in enumerate(["magic", "straße"]):
            land(source.path, [record(offset, None, word, partition=3)])
            deadline = time.monotonic() + 120
            while sink.read(spark).count() <= offset and time.monotonic() < deadline:
                time.sleep(0.1)
    finally:
        for query in queries:
            query.stop()
    output_df = decode_string_log(sink.read(spark))
    assert collect_sorted_rows(output_df, "partition_no", "key_text", "value_text") == [
        (3, None, "MAGIC"),
        (3, None, "STRASSE"),
    ]


def test_ingest_stores_valid_message_and_rejects_invalid_request(spark, at, sink):
    request_rows = [
        request(1, "m1"),
        (2, START_MICROS, "app", '{"to":"null"}'),
        request(3, "m1", "edited"),
    ]
    requests = LandedTable(
        land(at("requests"), request_rows, "message_requests"), REQUEST_SCHEMA
    )
    await_queries(
        ingest.ingest_and_store(
            spark, requests, sink, at("rejects"), at("store"), at("checkpoint")
        )
    )

    store = InsertOnlyStore(at("store"))
    rejected_df = rejected_requests_table(at("rejects")).read(spark)
    assert collect_sorted_rows(sink.read(spark), "offset_no", "rec_key") == [
        (0, b"m1"),
        (1, b"m1"),
    ]
    assert collect_sorted_rows(rejected_df, "status_code", "reason", "body") == [
        (400, "missing_id", '{"to":"null"}')
    ]
    assert collect_sorted_rows(
        lookup_message(store.messages.read(spark), "m1"), *MESSAGE.columns
    ) == [("m1", "a", "b", "hi")]
    assert collect_sorted_rows(store.skipped.read(spark), "msg_text") == [("edited",)]


def test_json_lines_ingest_reads_only_new_files_on_rerun(spark, at, sink):
    input_dir = Path(at("lines"))
    body = request(0, "m1")[3]
    (input_dir / "day-2").mkdir(parents=True)
    for name, text in (
        ("a.jsonl", f"\ufeff{body}\r\n\n{body}\n"),
        ("day-2/b", f"{body}\nx\ry"),
    ):
        (input_dir / name).write_bytes(text.encode())
        source = LandedLines(str(input_dir))
        await_queries(
            ingest.ingest_json_lines(
                spark, source, sink, at("rejects"), at("checkpoint")
            )
        )
    assert collect_sorted_rows(sink.read(spark), "offset_no", "rec_key") == [
        (n, b"m1") for n in range(3)
    ]
    rejected_df = rejected_lines_table(at("rejects")).read(spark)
    assert collect_sorted_rows(rejected_df, "body", "reason") == [
        ("", "malformed"),
        ("x\ry", "malformed"),
    ]


def test_load_halts_partition_at_duplicate_id_across_batches(spark, at, avro_of):
    source = avro_of(
        [message(n, "m1") for n in range(3)],
        [message(3, "m2"), message(0, "m3", partition=1)],
    )
    await_queries(
        loading.insert_until_conflict(spark, source, at("store"), at("checkpoint"))
    )
    store = InsertOnlyStore(at("store"))
    assert collect_sorted_rows(store.messages.read(spark), "msg_id") == [
        ("m1",),
        ("m3",),
    ]
    assert collect_sorted_rows(store.failures.read(spark)) == [(0, 1, "repeated_id")]


def test_fail_on_halt_raises_after_recording_conflict(spark, at, avro_of):
    source = avro_of([message(n, "m1") for n in range(3)])
    store = InsertOnlyStore(at("store"))
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="halted at offset 1: repeated_id"
        ):
            await_queries(
                loading.insert_until_conflict(
                    spark, source, store.path, at("job"), None, True
                )
            )
        assert collect_sorted_rows(store.attempts(spark), "outcome") == [
            ("inserted",),
            ("repeated_id",),
        ]


def test_late_record_below_halt_offset_is_checked_for_conflicts(spark, at, avro_of):
    store = InsertOnlyStore(at("store"))
    for records in ([message(1, "m1"), message(5, "m1")], [message(0, "m1")]):
        await_queries(
            loading.insert_until_conflict(
                spark, avro_of(records), store.path, at("checkpoint")
            )
        )
    assert collect_sorted_rows(store.messages.read(spark), "offset_no", "msg_id") == [
        (1, "m1")
    ]
    assert collect_sorted_rows(store.failures.read(spark), "offset_no") == [(0,), (5,)]


def test_upsert_ignores_late_arriving_stale_records(spark, at, avro_of):
    newer_records = [message(5, "m1", text="new"), record(6, "m2", None)]
    for records in (newer_records, [message(0, "m1", text="old"), message(1, "m2")]):
        await_queries(
            loading.upsert_messages(
                spark, avro_of(records), at("store"), at("checkpoint")
            )
        )
    assert collect_sorted_rows(
        message_upsert_table(at("store")).read(spark), "msg_id", "msg_text"
    ) == [("m1", "new")]


def test_reloading_log_inserts_no_duplicates(spark, at, avro_of):
    source = avro_of([message(0, "m1"), message(1, "m1", text="edited")])
    for checkpoint in ("first", "second"):
        await_queries(
            loading.insert_new_messages(spark, source, at("store"), at(checkpoint))
        )
    assert collect_sorted_rows(
        InsertOnlyStore(at("store")).messages.read(spark), "msg_text"
    ) == [("hi",)]


def test_late_message_merges_two_sessions(spark, at, avro_of):
    initial_batch = [
        message(0, "m1"),
        message(1, "m2", "b", "a", at=START_MICROS + 60 * MINUTE),
    ]
    source = avro_of(initial_batch, [message(2, "m3", at=START_MICROS + 30 * MINUTE)])
    await_queries(
        correlating.track_conversations(spark, source, at("sessions"), at("checkpoint"))
    )
    sessions_df = correlating.sessions_table(at("sessions")).read(spark)
    assert collect_sorted_rows(sessions_df) == [
        ("a", "b", START_MICROS, START_MICROS + 60 * MINUTE, 3, 2)
    ]


def test_replay_backfills_new_consumer_group_without_redelivering_to_existing_group(
    spark, at, log_of
):
    source = log_of(*([record(offset, None, "x")] for offset in (1, 0, 2)))
    commits = [
        (1, "old", "test", 0, 0, START_MICROS),
        (2, "old", "test", 0, 2, START_MICROS),
    ]
    for checkpoint, commit_rows in (
        ("first", commits),
        ("second", [*commits, (3, "new", "test", 0, None, START_MICROS)]),
    ):
        commits_df = spark.createDataFrame(
            build_arrow_table("consumer_commits", commit_rows)
        )
        await_queries(
            replay.replay_log(
                spark, source, commits_df, at("delivered"), at(checkpoint)
            )
        )
    delivered_df = replay.deliveries_table(at("delivered")).read(spark)
    assert collect_sorted_rows(delivered_df, "group_name", "offset_no") == [
        ("new", 0),
        ("new", 1),
        ("new", 2),
        ("old", 2),
    ]

"""Tests for batch job side outputs and reruns. All records are synthetic."""

import pytest

from logloom.batch import intake, rewriting
from logloom.schemas import MESSAGE, PERSON, PRIORITY_MESSAGE
from logloom.sources.avro_source import AvroSource, UndecodableRecordError
from logloom.sources.logs import ParquetLog
from tests.support import samples
from tests.support.samples import REGISTRY, START_MICROS, land, message, person, record
from tests.support.tables import collect_sorted_rows
from tests.support.wire import get_partition_for_key


def test_clean_log_routes_records_to_sink_or_quarantine_idempotently(spark, at):
    records = [person(0, "p1"), record(1, "p1", None), record(2, b"\xff", "junk")]
    source = AvroSource(
        ParquetLog(land(at("source"), records)), REGISTRY, at("quarantine")
    )
    for _ in range(2):
        rewriting.clean_log(
            spark, source, PERSON, ParquetLog(at("clean")), token="nightly"
        )
    assert collect_sorted_rows(ParquetLog(at("clean")).read(spark)) == records[:2]
    assert collect_sorted_rows(source.quarantined(spark)) == [
        (*records[2], "bad_header")
    ]


def test_strict_migration_writes_nothing_on_undecodable_record(spark, at):
    invalid_log = ParquetLog(land(at("source"), [message(0, "m1"), person(1, "p1")]))
    source = AvroSource(invalid_log, REGISTRY, strict=True)
    sink = ParquetLog(at("sink")).create(spark)
    with pytest.raises(
        UndecodableRecordError, match="wrong_schema at partition 0, offset 1"
    ):
        rewriting.migrate_log(spark, source, PRIORITY_MESSAGE, sink)
    assert sink.read(spark).isEmpty()


def test_compaction_is_idempotent(spark, at):
    changes = [
        ("a", "old"),
        ("b", "gone"),
        (None, "keyless"),
        ("a", "new"),
        ("b", None),
    ]
    records = [record(offset, *change) for offset, change in enumerate(changes)]
    source, compacted, recompacted = map(
        ParquetLog, (land(at("source"), records), at("once"), at("twice"))
    )
    rewriting.compact_log(spark, source, compacted)
    rewriting.compact_log(spark, compacted, recompacted)
    assert (
        collect_sorted_rows(recompacted.read(spark))
        == collect_sorted_rows(compacted.read(spark))
        == [records[3]]
    )


def test_rekeyed_log_is_partitioned_by_new_key(spark, tmp_path, at):
    source = ParquetLog(
        land(at("source"), [person(0, "p1", "Ann"), person(1, "p2", "Bo")])
    )
    sink = ParquetLog(at("by-name"), partitions=16, by_partition=True)
    rewriting.rekey_by_name(spark, source, REGISTRY, sink)
    partition_dirs = {
        path.name for path in tmp_path.glob("by-name/commit=*/partition_no=*")
    }
    assert partition_dirs == {
        f"partition_no={get_partition_for_key(name, 16)}" for name in ("Ann", "Bo")
    }
    assert collect_sorted_rows(sink.read(spark), "topic", "rec_key") == [
        ("by-name", b"Ann"),
        ("by-name", b"Bo"),
    ]


def test_validation_splits_requests_into_accepted_and_rejected_tables(spark, at):
    request_rows = [samples.request(1, "m1"), (2, START_MICROS, None, "{")]
    requests_df = spark.createDataFrame(
        samples.build_arrow_table("message_requests", request_rows)
    )
    intake.validate_requests(spark, requests_df, at("accepted"), at("rejects"))
    accepted_df = spark.read.parquet(at("accepted"))
    rejected_df = spark.read.parquet(at("rejects"))
    assert collect_sorted_rows(accepted_df, "request_id", *MESSAGE.columns) == [
        (1, "m1", "a", "b", "hi")
    ]
    assert collect_sorted_rows(rejected_df, "request_id", "reason", "body") == [
        (2, "malformed", "{")
    ]

"""Test idempotent table writes, logs and working directories."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logloom.batch.exchanging import incomplete_records_table, publish_table
from logloom.operators.formats import encode_string_log
from logloom.operators.publishing import build_delivery_receipts, publish_records
from logloom.schemas import MESSAGE, MESSAGE_SCHEMA, POSITION_COLUMNS
from logloom.sinks import tables
from logloom.sinks.outputs import to_table, write_outputs
from logloom.sinks.tables import AppendTable, KeyedTable
from logloom.sources import files
from logloom.sources.logs import ParquetLog
from logloom.workspace import Scratch, new_workspace_path
from tests.support.samples import land
from tests.support.tables import collect_sorted_rows
from tests.support.wire import get_partition_for_key


def test_append_is_idempotent_per_token(spark, at):
    table = AppendTable(at("table"), "id BIGINT")
    assert collect_sorted_rows(table.read(spark)) == []
    table.append(spark.range(2), "job-0")
    table.append(spark.range(5), "job-0")
    table.append(spark.range(1), "job-1")
    assert collect_sorted_rows(table.read(spark)) == [(0,), (0,), (1,)]
    assert collect_sorted_rows(spark.read.parquet(table.path), "id") == [
        (0,),
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(table.read(spark, [1])) == [(0,)]


def test_append_avoids_listing_table_with_many_commits(spark, at, monkeypatch):
    table = AppendTable(at("table"), "id BIGINT")
    table.append(spark.range(1), "first")
    for commit_number in range(1, 5000):
        Path(table.folder(commit_number)).mkdir()
    exists_spy = Mock(wraps=files.exists)
    children_spy = Mock(wraps=files.children)
    monkeypatch.setattr(files, "exists", exists_spy)
    monkeypatch.setattr(files, "children", children_spy)
    assert [table.append(spark.range(1), token) for token in ("first", "next")] == [
        0,
        5000,
    ]
    assert exists_spy.call_count < 30
    assert table.path not in [call.args[1] for call in children_spy.call_args_list]


def test_token_can_be_retried_after_failed_commit(spark, at, monkeypatch):
    table = AppendTable(at("table"), "id BIGINT")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "rename", Mock(side_effect=OSError))
        table.append(spark.range(1), "cut-short")
    table.append(spark.range(1, 2), "other")
    table.append(spark.range(1), "cut-short")
    assert collect_sorted_rows(table.read(spark)) == [(0,), (1,)]


def test_write_outputs_supports_cross_filesystem_and_partitioned_tables(
    spark, at, tmp_path
):
    mount_key = "fs.viewfs.mounttable.elsewhere.link./tables"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    viewfs_table = AppendTable("viewfs://elsewhere/tables/even", "id BIGINT")
    partitioned_table = AppendTable(at("all"), "id BIGINT, parity INT", ("parity",))
    outputs = [
        to_table(viewfs_table, "id % 2 = 0", id="-id"),
        to_table(partitioned_table, parity="id % 2"),
    ]
    for _ in range(2):
        write_outputs(spark.range(3), outputs, "once")
    assert collect_sorted_rows(viewfs_table.read(spark)) == [(-2,), (0,)]
    assert collect_sorted_rows(partitioned_table.read(spark)) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_failed_write_leaves_no_partial_data(spark, at):
    table = AppendTable(at("table"), "id BIGINT")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(0, 8, 1, 4).filter(F.assert_true(F.col("id") < 7).isNull()),
            "job-0",
        )
    assert collect_sorted_rows(table.read(spark)) == []
    table.append(spark.range(1), "job-0")
    assert collect_sorted_rows(spark.read.parquet(table.path), "id") == [(0,)]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, at, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_LAYERS_TO_FOLD", 3)
    table = KeyedTable(at("table"), "id BIGINT, step INT", ("id",))
    expected = {}
    for step in range(8):
        keys = range(step % 3, step % 3 + 4)
        changes_df = spark.range(keys.start, keys.stop, 1, 1)
        table.merge(
            changes_df.selectExpr("id", f"{step} AS step", f"id = {step} AS deleted")
        )
        expected.update(dict.fromkeys(keys, step))
        if step in keys:
            del expected[step]
        assert collect_sorted_rows(table.read(spark)) == sorted(expected.items())
    assert len(list(Path(table.path, "snapshots").glob("commit=*"))) == 2


def test_merge_keeps_highest_version_across_snapshots(spark, at, monkeypatch):
    monkeypatch.setattr(tables, "MIN_LAYERS_TO_FOLD", 1)
    table = KeyedTable(at("table"), "id INT, version INT", ("id",), ("version",))
    for changes in (
        "(1, 5, false)",
        "(2, 5, true)",
        "(1, 0, true), (2, 0, false), (3, 0, false)",
    ):
        table.merge(spark.sql(f"VALUES {changes} AS changes(id, version, deleted)"))
    assert collect_sorted_rows(table.read(spark)) == [(1, 5), (3, 0)]


def test_table_rejects_directory_with_conflicting_data(spark, at):
    with pytest.raises(FileExistsError):
        AppendTable(land(at("landed"), []), "id BIGINT").append(spark.range(1))

    table = AppendTable(at("table"), "id BIGINT")
    for _ in range(2):
        table.create(spark.range(1), "rebuild")
    with pytest.raises(FileExistsError):
        table.create(spark.range(1))


def test_appends_assign_consecutive_offsets_per_partition(spark, at):
    key_by_partition = {get_partition_for_key(key, 2): key for key in "abcd"}
    log = ParquetLog(at("log"), "greetings", partitions=2)
    for partitions in ([0, 1, 0], [0], [1]):
        rows = [
            (n, key_by_partition[partition], "hi")
            for n, partition in enumerate(partitions)
        ]
        text_df = spark.createDataFrame(
            rows, "n BIGINT, key_text STRING, value_text STRING"
        )
        publish_records(encode_string_log(text_df), log, ["n"])

    receipts_df = build_delivery_receipts(log.read(spark)).filter(
        "written_at IS NOT NULL"
    )
    assert set(collect_sorted_rows(receipts_df, "topic")) == {("greetings",)}
    assert collect_sorted_rows(receipts_df, *POSITION_COLUMNS) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]


def test_incomplete_rows_are_quarantined_or_fail_in_strict_mode(spark, at):
    messages_df = spark.createDataFrame(
        [("1", "", "null", "t"), ("2", "a", None, None)], MESSAGE_SCHEMA
    )
    log = ParquetLog(at("log")).create(spark)
    with pytest.raises(PySparkException, match="required field is null: to"):
        publish_table(spark, messages_df, MESSAGE, log, at("incomplete"), strict=True)
    assert log.read(spark).isEmpty()

    for _ in range(2):
        publish_table(
            spark, messages_df, MESSAGE, log, at("incomplete"), token="export"
        )
    assert collect_sorted_rows(log.read(spark), "rec_key") == [(b"1",)]
    assert collect_sorted_rows(
        incomplete_records_table(at("incomplete"), MESSAGE).read(spark)
    ) == [("2", "a", None, None, "to")]


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    retained_df = Scratch(spark).keep(spark.range(1))
    with Scratch(spark) as scratch:
        file = Path(
            scratch.keep(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()
    assert collect_sorted_rows(retained_df) == [(0,)]


def test_workspace_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_workspace_path(SimpleNamespace(conf={}, sparkContext=spark_context), "job")

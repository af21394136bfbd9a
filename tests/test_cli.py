"""Tests for the command-line interface."""

import pytest
from pyspark.errors import StreamingQueryException

from logloom.cli import JOBS, build_parser, main
from logloom.sources.logs import ParquetLog
from tests.support.samples import (
    START_MICROS,
    land,
    message,
    person,
    record,
    write_data_folder,
)
from tests.support.tables import MINUTE, collect_sorted_rows


@pytest.mark.parametrize("bound", ["maxFilesPerTrigger=1", "maxBytesPerTrigger=500g"])
def test_job_command_runs_with_path_arguments(spark, tmp_path, at, bound):
    write_data_folder(tmp_path, {})
    land(
        at("people"), [person(n, "p1", at=START_MICROS + n * MINUTE) for n in range(3)]
    )
    main(
        f"job throttle_people --source {at('people')} --registry {at('schema_registry.parquet')} "
        f"--strict --sink {at('calm')} --checkpoint {at('checkpoint')} --wait 120 "
        f"--read-option {bound}".split()
    )
    assert collect_sorted_rows(
        ParquetLog(at("calm")).read(spark), "topic", "offset_no"
    ) == [
        ("calm", 0),
        ("calm", 2),
    ]


def test_fail_on_halt_raises_and_byte_limits_accept_units(spark, tmp_path, at):
    write_data_folder(tmp_path, {"message_log": [message(0, "m1"), message(1, "m1")]})

    def run_load_job(job, *flags):
        source_args = f"--source {at('message_log.parquet')} --registry {at('schema_registry.parquet')}"
        output_args = f"--store {at(job)} --checkpoint {at(job)}-progress"
        main([*f"job {job} {source_args} --strict {output_args}".split(), *flags])

    run_load_job("append_messages", "--read-option", "maxBytesPerTrigger=50g")
    with pytest.raises(StreamingQueryException, match="halted at offset 1"):
        run_load_job(
            "insert_until_conflict",
            "--fail-on-halt",
            "--read-option",
            "maxBytesPerTrigger=1k",
        )


def test_query_command_writes_result(spark, tmp_path, at):
    write_data_folder(
        tmp_path, {"text_log": [record(0, "feed", "a"), record(1, "feed", "b")]}
    )
    main(["query", "count_by_key", "--data", str(tmp_path), "--output", at("counts")])
    assert collect_sorted_rows(spark.read.parquet(at("counts"))) == [("feed", 2)]


@pytest.mark.parametrize(
    "command", ["query", "job", *(f"job {job.__name__}" for job in JOBS)]
)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*command.split(), "--help"])
    assert f"usage: logloom {command}" in capsys.readouterr().out

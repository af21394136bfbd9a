"""Tests that micro-batch size limits do not change job output, regardless of file layout."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logloom.schemas import POSITION_COLUMNS, REQUEST_SCHEMA
from logloom.sinks.endpoints import function_endpoint
from logloom.sinks.journal import DeliveryJournal
from logloom.sinks.tables import AppendTable
from logloom.sources.catalog import SCHEMAS, Catalog
from logloom.sources.landing import LandedTable
from logloom.sources.logs import ParquetLog
from logloom.streaming.delivery import post_messages
from logloom.streaming.in_order import start_ordered_stream
from logloom.streaming.ingest import ingest_messages
from logloom.streaming.runner import await_queries
from tests.support import samples
from tests.support.harness import (
    assert_query_rows,
    collect_query_rows,
    submit_selected_tests,
)
from tests.support.odd import make_edge_case_tables
from tests.support.tables import collect_sorted_rows

ORDERED_QUERIES = (
    "post_messages",
    "post_redelivery_after_crash",
    "insert_until_conflict",
    "insert_new_messages",
    "upsert_messages",
    "dedup_people",
    "dedup_with_expiry",
    "lookup_dedup_state",
    "distinct_people_by_name",
    "message_round_trip",
    "relay_message_log",
    "same_name_counts",
)
SINGLE_FILE_TRIGGER_OPTIONS = {"maxFilesPerTrigger": "1"}


@pytest.fixture(scope="module")
def bounded(request, spark, tmp_path_factory):
    """Run queries at one file per trigger, with each streamed table shuffled into one three-file append."""
    data_dir, tables = tmp_path_factory.mktemp("bounded"), make_edge_case_tables(seed=4)
    for name in ("person_log", "message_log", "message_requests"):
        df = spark.createDataFrame(samples.build_arrow_table(name, tables[name]))
        AppendTable(f"{data_dir}/{name}.parquet", SCHEMAS[name]).append(
            df.repartition(3)
        )
    data_dir = samples.write_data_folder(data_dir, tables)

    def with_file_limit(get_source):
        return lambda self, name: replace(
            get_source(self, name), options=SINGLE_FILE_TRIGGER_OPTIONS
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Catalog, "log", with_file_limit(Catalog.log))
        patch.setattr(Catalog, "landed", with_file_limit(Catalog.landed))
        return data_dir, submit_selected_tests(
            request, lambda name: collect_query_rows(spark, name, data_dir)
        )


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_one_file_per_trigger_matches_single_batch_output(bounded, name):
    data_dir, futures = bounded
    assert_query_rows(name, futures[name].result(), data_dir)


@pytest.mark.parametrize("by_partition", [False, True])
def test_posts_all_ingested_messages_with_max_bytes_per_trigger(
    spark, at, by_partition
):
    request_rows = [samples.request(n << 40, f"m{n}") for n in range(3000)]
    requests = LandedTable(
        samples.land(at("requests"), request_rows, "message_requests"), REQUEST_SCHEMA
    )
    log = ParquetLog(at("a log"), by_partition=by_partition)
    await_queries(ingest_messages(spark, requests, log, at("rejects"), at("ingest")))

    log_size_kb = (
        sum(file.stat().st_size for file in Path(log.path).rglob("*.parquet")) // 1024
    )
    source = replace(log, options={"maxBytesPerTrigger": f"{log_size_kb // 2 + 1}k"})
    endpoint = function_endpoint(lambda call: 201)
    await_queries(
        post_messages(
            spark, source, samples.REGISTRY, endpoint, at("journal"), at("post")
        )
    )

    journal = DeliveryJournal(at("journal"))
    assert collect_sorted_rows(
        journal.calls(spark), *POSITION_COLUMNS
    ) == collect_sorted_rows(log.read(spark), *POSITION_COLUMNS)
    assert (
        journal.calls(spark).count() == 3000 and journal.events.commit_count(spark) == 4
    )


@pytest.mark.parametrize("later_options", [{"maxFilesPerTrigger": "2"}, {}])
def test_restart_resumes_at_failed_chunk_when_trigger_limit_changes(
    spark, at, later_options
):
    for file_index in range(4):
        records = [
            samples.record(n, None, "x", n % 3) for n in range(file_index, 40, 4)
        ]
        source = ParquetLog(
            samples.land(at("source"), records), options=SINGLE_FILE_TRIGGER_OPTIONS
        )
    chunks = []

    def write_chunk(chunk_df, token):
        chunks.append((token, collect_sorted_rows(chunk_df, *POSITION_COLUMNS)))
        if len(chunks) == 2:
            raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        await_queries(
            start_ordered_stream(spark, source, write_chunk, at("checkpoint"))
        )
    source = replace(source, options=later_options)
    await_queries(start_ordered_stream(spark, source, write_chunk, at("checkpoint")))

    assert (
        chunks.pop(1) == chunks[1] and [len(chunk) for _, chunk in chunks] == [10] * 4
    )
    assert [row for _, chunk in chunks for row in chunk] == collect_sorted_rows(
        source.read(spark), *POSITION_COLUMNS
    )

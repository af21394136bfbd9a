"""Test that batch boundaries, crashes and restarts do not change a streaming job's output.

Each job first processes the first half of its input. The second half then arrives, and a crash is
injected after every committed write. The job is restarted until it has nothing left to write.
"""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logloom.plans.run import RunContext
from logloom.sources import files
from logloom.sources.catalog import Catalog
from tests.support import samples
from tests.support.harness import (
    assert_query_rows,
    collect_query_rows,
    submit_selected_tests,
)
from tests.support.odd import make_edge_case_tables

STREAMING_QUERIES = (
    "uppercase_stream",
    "uppercase_people",
    "people_audit_lines",
    "relay_message_log",
    "anagram_counts",
    "same_name_counts",
    "anagram_totals",
    "caseless_anagram_counts",
    "hourly_name_counts",
    "approx_name_counts",
    "resume_name_counts",
    "dedup_people",
    "lookup_dedup_state",
    "distinct_people_by_name",
    "dedup_with_expiry",
    "ingest_messages",
    "message_round_trip",
    "materialize_messages",
    "insert_new_messages",
    "insert_until_conflict",
    "upsert_messages",
    "replay_log",
    "conversation_sessions",
    "request_publish_match",
)
STREAMED_TABLES = ("person_log", "text_log", "message_log", "message_requests")
SIMULATED_CRASH_MESSAGE = "made-up crash after a commit"


@pytest.fixture(scope="module")
def restarted(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")
    tables = make_edge_case_tables(seed=2)
    stream_inputs = {
        name: sorted(tables.pop(name), key=lambda row: row[:3])
        for name in STREAMED_TABLES
    }
    crash_dirs, original_rename = set(), files.rename

    def rename_then_crash(session, source, target):
        original_rename(session, source, target)
        if crash_dirs & set(Path(target).parents):
            raise RuntimeError(SIMULATED_CRASH_MESSAGE)

    def init_with_fixed_work_dir(self, session, data_dir, label):
        self.tables, self.folder = Catalog(session, data_dir), f"{data_dir}/work"

    def write_input_half(data_dir, half_index):
        for table, rows in stream_inputs.items():
            midpoint = len(rows) // 2
            samples.land(
                data_dir / f"{table}.parquet",
                (rows[:midpoint], rows[midpoint:])[half_index],
                table,
            )

    def run_with_crashes(name):
        data_dir = root / name
        write_input_half(data_dir, 0)
        samples.write_data_folder(data_dir, tables)
        collect_query_rows(spark, name, str(data_dir))
        write_input_half(data_dir, 1)
        crash_dirs.add(data_dir)
        for crash_count in range(10):
            try:
                return (
                    str(data_dir),
                    crash_count,
                    collect_query_rows(spark, name, str(data_dir)),
                )
            except StreamingQueryException as error:
                assert SIMULATED_CRASH_MESSAGE in str(error)
        raise AssertionError("the job keeps writing after restarts")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "rename", rename_then_crash)
        patch.setattr(RunContext, "__init__", init_with_fixed_work_dir)
        return submit_selected_tests(request, run_with_crashes)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_query_recovers_from_crash_after_every_commit(restarted, name):
    data_dir, crash_count, rows = restarted[name].result()
    assert crash_count > 0
    assert_query_rows(name, rows, data_dir)

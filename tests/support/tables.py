"""Load a data folder into Python objects, with timestamps in microseconds, and compare results."""

import json
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import wire

LOG_TABLES = ("person_log", "text_log", "message_log", "subscriber_log", "count_log")
AVRO_LOG_SCHEMAS = {
    "person_log": wire.PERSON,
    "message_log": wire.MESSAGE,
    "subscriber_log": wire.SUBSCRIBER,
}
RECENT_LOG_TABLE = "recent_message_log"
OTHER_TABLES = (
    "schema_registry",
    "message_requests",
    "message_store",
    "store_dumps",
    "subscribers",
    "consumer_commits",
    "lookups",
)

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def arrow_to_tuples(table):
    """Return the rows of an Arrow table as tuples."""
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples."""
    return sort_rows(
        arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    actual, expected = list(actual), list(expected)
    if any(isinstance(value, float) for row in expected for value in row):
        assert sort_rows(actual) == [
            tuple(map(_approx_if_float, row)) for row in sort_rows(expected)
        ]
        return
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert (sort_rows(extra)[:3], sort_rows(missing)[:3]) == ([], [])


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-7) if isinstance(value, float) else value


def group_by(items, key_fn):
    groups = defaultdict(list)
    for item in items:
        groups[key_fn(item)].append(item)
    return groups


@cache
def load(folder):
    """Load all tables in a folder, with log records decoded and sorted by partition and offset."""
    data = SimpleNamespace(
        **{
            name: _read_table(folder, name)
            for name in (*LOG_TABLES, RECENT_LOG_TABLE, *OTHER_TABLES)
        }
    )
    writer_schemas = {
        row.schema_id: [
            (f["name"], f["type"]) for f in json.loads(row.schema_json)["fields"]
        ]
        for row in data.schema_registry
    }
    required_fields = {**AVRO_LOG_SCHEMAS, RECENT_LOG_TABLE: wire.MESSAGE}
    for name in (*LOG_TABLES, RECENT_LOG_TABLE):
        for record in getattr(data, name):
            record.log_name, record.key = name, wire.text(record.rec_key)
            record.position = (record.partition_no, record.offset_no)
            if name in required_fields:
                record.verdict, record.written = wire.decode_avro_frame(
                    record.rec_value, required_fields[name], writer_schemas
                )
                record.fields = tuple(
                    record.written.get(field) for field in required_fields[name]
                )
                record.id = record.fields[0]
        getattr(data, name).sort(key=lambda record: record.position)

    for request in data.message_requests:
        request.reason, request.fields = wire.validate_request(request.body)
    data.message_requests.sort(key=lambda request: request.request_id)
    data.accepted = [request for request in data.message_requests if not request.reason]
    data.records = [record for name in LOG_TABLES for record in getattr(data, name)]
    data.people = [record for record in data.person_log if record.verdict == "ok"]
    data.messages = [record for record in data.message_log if record.verdict == "ok"]
    data.stored = {
        m.msg_id: (m.msg_id, m.msg_from, m.msg_to, m.msg_text)
        for m in data.message_store
    }
    return data


def _read_table(folder, table_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return [
        SimpleNamespace(**dict(zip(table.column_names, row)))
        for row in arrow_to_tuples(table)
    ]

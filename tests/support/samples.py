"""Builders for small logs and data folders. All names and messages are synthetic."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from logloom.sources.catalog import SCHEMAS
from logloom.sources.registry import Registry
from tests.support import wire
from tests.support.tables import DAY

START_MICROS = 20_000 * DAY

SCHEMAS_BY_ID = {
    1: wire.PERSON,
    2: wire.SUBSCRIBER,
    3: wire.MESSAGE,
    11: wire.PERSON[::-1],
    12: wire.PERSON[:2],
    13: (
        ("birth_year", "string"),
        ("verified", "boolean"),
        *wire.PERSON,
        ("middlename", "string"),
    ),
    14: (("urgent", "int"), *wire.MESSAGE[::-1], ("priority", "int")),
    -7: (("town", "string"), *wire.SUBSCRIBER[::-1]),
}
REGISTRY = Registry(SCHEMAS_BY_ID)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def build_arrow_table(table_name, rows):
    """Build an Arrow table from rows given in the named source table's column order."""
    column_defs = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[sql_type]) for column, sql_type in column_defs
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def record(offset, key, value, partition=0, at=START_MICROS, topic="test"):
    """Build a raw log record, encoding string keys and values as UTF-8."""
    key, value = (
        part.encode() if isinstance(part, str) else part for part in (key, value)
    )
    return topic, partition, offset, at, key, value


def person(offset, person_id, name="Ann", lastname="Lee", **kwargs):
    return record(
        offset,
        kwargs.pop("key", person_id),
        wire.encode_avro_frame(1, person_id, name, lastname),
        **kwargs,
    )


def message(offset, msg_id, sender="a", recipient="b", text="hi", **kwargs):
    return record(
        offset,
        msg_id,
        wire.encode_avro_frame(3, msg_id, sender, recipient, text),
        **kwargs,
    )


def request(request_id, msg_id, text="hi", at=START_MICROS):
    return (
        request_id,
        at,
        "app",
        json.dumps({"id": msg_id, "from": "a", "to": "b", "text": text}),
    )


def create_log_df(spark, records):
    return spark.createDataFrame(build_arrow_table("text_log", records))


def land(folder, rows, table_name="text_log"):
    """Add a Parquet file with the folder's latest mtime, so streams read files in write order."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    # Write to a hidden path and rename, so a running stream never sees a partial file.
    temp_path = folder / "_landing"
    pq.write_table(build_arrow_table(table_name, rows), temp_path)
    os.utime(temp_path, (START_MICROS // 1_000_000 + file_index,) * 2)
    temp_path.rename(folder / f"part-{file_index}.parquet")
    return str(folder)


def write_data_folder(folder, tables):
    """Write the given tables, the test registry and empty other tables, skipping existing ones."""
    registry_rows = [
        (
            schema_id,
            "test-value",
            version,
            json.dumps({"fields": [{"name": n, "type": t} for n, t in schema]}),
        )
        for version, (schema_id, schema) in enumerate(SCHEMAS_BY_ID.items())
    ]
    for table_name in SCHEMAS:
        rows = {"schema_registry": registry_rows, **tables}.get(table_name, [])
        if not Path(folder, f"{table_name}.parquet").exists():
            pq.write_table(
                build_arrow_table(table_name, rows), f"{folder}/{table_name}.parquet"
            )
    return str(folder)

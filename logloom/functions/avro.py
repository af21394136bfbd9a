"""Framed Avro values: a zero magic byte, a 4-byte schema id and a binary-encoded record.

Encoding uses built-in expressions. Decoding must scan each value field by field, which as a single
SQL expression exceeds the JVM's compilation limits. Instead, a vectorized UDF locates the fields
and built-in expressions extract only those a query uses.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.avro_types import read_varints, skip_values
from logloom.schemas import Field, Layout, RecordType

HEADER_BYTES = 5

DECODE_STATUSES = (
    "ok",
    "tombstone",
    "bad_header",
    "unknown_schema",
    "wrong_schema",
    "bad_body",
)
_OK, _TOMBSTONE, _BAD_HEADER, _UNKNOWN_SCHEMA, _WRONG_SCHEMA, _BAD_BODY = range(
    len(DECODE_STATUSES)
)


def encode_framed_value(record: RecordType) -> Column:
    """Encode a record's columns as a framed Avro value, or null if any column is null."""
    header = b"\0" + record.schema_id.to_bytes(4, "big", signed=True)
    body_sql = ", ".join(_field_bytes_sql(field) for field in record.fields)
    return F.expr(f"concat(X'{header.hex()}', {body_sql})")


def locate_fields(
    value_column: str,
    record: RecordType,
    readable_layouts: Mapping[int, Layout],
    registered_ids: Sequence[int],
) -> Column:
    """Return a struct of ``verdict_no``, ``schema_id`` and a ``found_<column>`` integer per field.

    The integer is null if the value is undecodable or the writer schema lacks the field.
    Use :func:`extract_field_value` to convert it to the field's value.
    """
    field_columns = {
        (field.name, field.kind): f"found_{field.column}" for field in record.fields
    }
    fields_ddl = ", ".join(f"{name} BIGINT" for name in field_columns.values())

    @F.arrow_udf(f"verdict_no TINYINT, schema_id INT, {fields_ddl}")
    def locate_avro_fields(values: pa.Array) -> pa.Array:
        return _locate_fields_batch(
            values, field_columns, readable_layouts, registered_ids
        )

    return locate_avro_fields(value_column)


def extract_field_value(value_column: str, field: Field) -> Column:
    """Extract a located field. For strings, ``found_<column>`` packs the byte offset and length."""
    found_column = f"found_{field.column}"
    if field.kind != "string":
        return F.expr(f"{field.kind}({found_column})")
    slice_sql = f"substr({value_column}, int(shiftright({found_column}, 32)) + 1, int({found_column} & {2**32 - 1}))"
    return F.expr(f"make_valid_utf8(string({slice_sql}))")


def _locate_fields_batch(
    values: pa.Array,
    field_columns: Mapping[tuple[str, str], str],
    readable_layouts: Mapping[int, Layout],
    registered_ids: Sequence[int],
) -> pa.StructArray:
    data, starts, ends = _flatten_values(values)
    has_value = values.is_valid().to_numpy(zero_copy_only=False)
    headers = data.take(starts[:, None] + np.arange(HEADER_BYTES), mode="clip")
    is_framed = has_value & (ends - starts >= HEADER_BYTES) & (headers[:, 0] == 0)
    schema_ids = headers[:, 1:].copy().view(">i4").ravel().astype(np.int32)

    statuses = np.select(
        [~has_value, ~is_framed, np.isin(schema_ids, registered_ids)],
        [_TOMBSTONE, _BAD_HEADER, _WRONG_SCHEMA],
        _UNKNOWN_SCHEMA,
    ).astype(np.int8)
    field_values = {field: np.zeros(len(values), np.int64) for field in field_columns}
    null_masks = {field: np.ones(len(values), bool) for field in field_columns}

    for schema_id in readable_layouts.keys() & set(
        np.unique(schema_ids[is_framed]).tolist()
    ):
        rows = np.flatnonzero(is_framed & (schema_ids == schema_id))
        scanned_fields, is_valid = _scan_fields(
            data, starts[rows], ends[rows], readable_layouts[schema_id]
        )
        statuses[rows] = np.where(is_valid, _OK, _BAD_BODY)
        for field in field_columns.keys() & scanned_fields.keys():
            field_values[field][rows], null_masks[field][rows] = (
                scanned_fields[field],
                ~is_valid,
            )

    columns = {
        "verdict_no": pa.array(statuses),
        "schema_id": pa.array(schema_ids, mask=~is_framed),
    }
    for field, name in field_columns.items():
        columns[name] = pa.array(field_values[field], mask=null_masks[field])
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def _flatten_values(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a contiguous byte buffer (never empty) and each value's start and end offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data or b"\0", np.uint8), offsets[:-1], offsets[1:]


def _scan_fields(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, layout: Layout
) -> tuple[dict[tuple[str, str], np.ndarray], np.ndarray]:
    """Scan a batch of values with the same layout and return their fields and a validity mask.

    A truncated value reads into the next one. It then overruns its end offset, marking it invalid.
    """
    offsets = starts + HEADER_BYTES
    is_valid = np.ones(len(starts), bool)
    fields = {}
    for name, avro_type in layout:
        if avro_type == "boolean":
            fields[name, avro_type], offsets = (
                data.take(offsets, mode="clip") == 1,
                offsets + 1,
            )
        elif avro_type == "int":
            fields[name, avro_type], offsets, in_range = read_varints(data, offsets)
            is_valid &= in_range
        elif avro_type == "string":
            length, offsets, in_range = read_varints(data, offsets)
            is_valid &= in_range & (length >= 0)
            fields[name, avro_type], offsets = (
                offsets - starts
            ) << 32 | length, offsets + np.maximum(length, 0)
        else:
            offsets = skip_values(data, offsets, ends, avro_type)
    return fields, is_valid & (offsets <= ends)


def _field_bytes_sql(field: Field) -> str:
    column = f"`{field.column}`"
    if field.kind == "boolean":
        return f"CASE {column} WHEN true THEN X'01' WHEN false THEN X'00' END"
    if field.kind == "int":
        zigzag = f"(shiftleft(bigint({column}), 1) ^ shiftright(int({column}), 31))"
        return _varint_bytes_sql(zigzag)
    zigzag = f"shiftleft(bigint(octet_length({column})), 1)"
    return f"{_varint_bytes_sql(zigzag)}, binary({column})"


def _varint_bytes_sql(bits: str) -> str:
    """Build SQL for a varint: 7 bits per byte, low bits first, high bit set on all but the last."""
    shifts = f"sequence(0, length(bin({bits})) - 1, 7)"
    byte = (
        f"shiftright({bits}, shift) & 127 | if(shiftright({bits}, shift) > 127, 128, 0)"
    )
    multibyte = (
        f"aggregate({shifts}, 0L, (bytes, shift) -> shiftleft(bytes, 8) | {byte})"
    )
    return f"if({bits} < 128, binary(chr({bits})), unhex(hex({multibyte})))"

"""Avro writer schema parsing and vectorized skipping of values of any type.

Jobs read only strings, ints and booleans, but must skip any other fields a producer has added.
"""

import json
from dataclasses import dataclass, field

import numpy as np

from logloom.schemas import Layout

# Byte sizes of fixed-width primitives and bit widths of varint-encoded types.
_FIXED_BYTES = {"null": 0, "boolean": 1, "float": 4, "double": 8}
_VARINT_BITS = {"int": 32, "long": 64, "enum": 32}
_PRIMITIVES = (*_FIXED_BYTES, "int", "long", "string", "bytes")


@dataclass(eq=False)
class ComplexType:
    """An Avro ``record``, ``union``, ``array`` or ``fixed`` type. Records may be recursive."""

    shape: str
    parts: list["str | Composite"] = field(default_factory=list)
    size: int = 0


def parse_record_layout(schema_json: str) -> Layout:
    """Return each field's name and type, or an empty tuple for a non-record schema."""
    schema = json.loads(schema_json)
    if not (isinstance(schema, dict) and "fields" in schema):
        return ()
    field_types = _resolve_type({**schema, "type": "record"}, {}, "").parts
    return tuple(
        (field_def["name"], avro_type)
        for field_def, avro_type in zip(schema["fields"], field_types)
    )


def read_varints(
    data: np.ndarray, offsets: np.ndarray, bit_width: int = 32
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode zigzag varints, returning values, next offsets and whether each fits ``bit_width``."""
    bits = np.zeros(len(offsets), np.uint64)
    next_offsets = offsets.copy()
    in_range = np.ones(len(offsets), bool)
    pending = np.arange(len(offsets))
    for shift in range(0, bit_width, 7):
        byte = data.take(next_offsets[pending], mode="clip").astype(np.uint64)
        bits[pending] |= (byte & 0x7F) << shift
        next_offsets[pending] += 1
        if bit_width - shift < 7:
            in_range[pending] = byte >> (bit_width - shift) == 0
        if not len(pending := pending[byte >= 0x80]):
            break
    return ((bits >> 1) ^ -(bits & 1)).view(np.int64), next_offsets, in_range


def skip_values(
    data: np.ndarray,
    offsets: np.ndarray,
    ends: np.ndarray,
    avro_type: str | ComplexType,
) -> np.ndarray:
    """Skip one value per row and return the new offsets, which exceed ``ends`` for corrupt rows."""
    offsets = offsets.copy()

    def consume_varints(rows: np.ndarray, bit_width: int = 64) -> np.ndarray:
        values, next_offsets, in_range = read_varints(data, offsets[rows], bit_width)
        offsets[rows] = np.where(in_range, next_offsets, ends[rows] + 1)
        return values

    def skip_bytes(rows: np.ndarray, sizes: np.ndarray | int) -> None:
        in_bounds = (sizes >= 0) & (sizes <= ends[rows] - offsets[rows])
        offsets[rows] = np.where(in_bounds, offsets[rows] + sizes, ends[rows] + 1)

    # Each stack entry holds row indices and their next type. For arrays it also tracks the items left
    # in each row's block and the last item's start offset, so a block of zero-byte items ends early.
    stack = [(np.arange(len(offsets)), avro_type, None)]
    while stack:
        rows, avro_type, block = stack.pop()
        in_bounds = offsets[rows] <= ends[rows]
        if not len(rows := rows[in_bounds]):
            continue
        match avro_type:
            case "string" | "bytes":
                skip_bytes(rows, consume_varints(rows, 32))
            case str() if avro_type in _VARINT_BITS:
                consume_varints(rows, _VARINT_BITS[avro_type])
            case str():
                skip_bytes(rows, _FIXED_BYTES.get(avro_type, -1))
            case ComplexType("fixed"):
                skip_bytes(rows, avro_type.size)
            case ComplexType("record", parts):
                stack += [(rows, part, None) for part in reversed(parts)]
            case ComplexType("union", parts):
                branches = consume_varints(rows)
                skip_bytes(rows[(branches < 0) | (branches >= len(parts))], -1)
                stack += [
                    (rows[branches == n], part, None) for n, part in enumerate(parts)
                ]
            case ComplexType("array", [item]):
                remaining, item_starts = (
                    (np.zeros_like(rows), offsets[rows])
                    if block is None
                    else block[:, in_bounds]
                )
                is_block_start = (remaining == 0) | (item_starts == offsets[rows])
                remaining[is_block_start] = consume_varints(rows[is_block_start])
                sized_rows = rows[remaining < 0]
                counted_rows = rows[remaining > 0]
                skip_bytes(sized_rows, consume_varints(sized_rows))
                block_state = np.stack(
                    [remaining[remaining > 0] - 1, offsets[counted_rows]]
                )
                stack += [
                    (sized_rows, avro_type, None),
                    (counted_rows, avro_type, block_state),
                    (counted_rows, item, None),
                ]
    return offsets


def _resolve_type(
    schema: str | list | dict, named_types: dict, namespace: str
) -> str | ComplexType:
    """Resolve a type. Code generators emit even primitives as objects: ``{"type": "string"}``."""
    if isinstance(schema, list):
        return ComplexType(
            "union",
            [_resolve_type(branch, named_types, namespace) for branch in schema],
        )
    if isinstance(schema, str):
        if schema in _PRIMITIVES:
            return schema
        return named_types.get(_full_name(schema, namespace)) or named_types.get(
            schema, "undefined"
        )

    name = _full_name(schema.get("name", ""), schema.get("namespace", namespace))
    match schema["type"]:
        case "array":
            return ComplexType(
                "array", [_resolve_type(schema["items"], named_types, namespace)]
            )
        case "map":
            entry = ComplexType(
                "record",
                ["string", _resolve_type(schema["values"], named_types, namespace)],
            )
            return ComplexType("array", [entry])
        case "enum":
            named_types[name] = "enum"
        case "fixed":
            named_types[name] = ComplexType("fixed", size=schema["size"])
        case "record" | "error":
            record = named_types.setdefault(name, ComplexType("record"))
            record_namespace = name.rpartition(".")[0]
            record.parts = [
                _resolve_type(field_def["type"], named_types, record_namespace)
                for field_def in schema["fields"]
            ]
        case other:
            return _resolve_type(other, named_types, namespace)
    return named_types[name]


def _full_name(name: str, namespace: str | None) -> str:
    return name if "." in name or not namespace else f"{namespace}.{name}"

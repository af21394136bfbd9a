"""Pure-Python wire format encoders and decoders, implemented independently of the library's."""

import io
import json
import struct

PERSON = (("id", "string"), ("name", "string"), ("lastname", "string"))
MESSAGE = (("id", "string"), ("from", "string"), ("to", "string"), ("text", "string"))
SUBSCRIBER = (
    ("id", "string"),
    ("name", "string"),
    ("age", "int"),
    ("is_qa_automation", "boolean"),
)
MESSAGE_FIELDS = tuple(name for name, _ in MESSAGE)


def text(raw):
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def to_upper_hex(raw):
    return None if raw is None else raw.hex().upper()


def encode_count(count):
    return struct.pack(">q", count)


def encode_varint(value):
    zigzag = value * 2 if value >= 0 else -value * 2 - 1
    encoded = b""
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([zigzag])


def encode_avro_frame(schema_id, *values):
    encoded = struct.pack(">bi", 0, schema_id)
    for value in values:
        if isinstance(value, bool):
            encoded += bytes([value])
        elif isinstance(value, int):
            encoded += encode_varint(value)
        else:
            raw = value.encode() if isinstance(value, str) else value
            encoded += encode_varint(len(raw)) + raw
    return encoded


def decode_avro_frame(raw, required_fields, writer_schemas):
    """Return the decode status and, on success, the field values keyed by (name, type)."""
    if raw is None:
        return "tombstone", {}
    if len(raw) < 5 or raw[0] != 0:
        return "bad_header", {}
    writer_schema = writer_schemas.get(extract_schema_id(raw))
    if writer_schema is None:
        return "unknown_schema", {}
    if any(field not in writer_schema for field in required_fields):
        return "wrong_schema", {}
    body = io.BytesIO(raw[5:])
    try:
        return "ok", {field: _read_value(body, field[1]) for field in writer_schema}
    except ValueError:
        return "bad_body", {}


def extract_schema_id(raw):
    return struct.unpack(">i", raw[1:5])[0]


def _read_bytes(stream, size):
    raw = stream.read(max(size, 0))
    if len(raw) != size:
        raise ValueError("cut off or negative length")
    return raw


def _read_value(stream, avro_type):
    if avro_type == "boolean":
        return _read_bytes(stream, 1) == b"\1"
    if avro_type == "string":
        return text(_read_bytes(stream, _read_value(stream, "int")))
    zigzag = 0
    for byte_index in range(5):
        (byte,) = _read_bytes(stream, 1)
        zigzag += byte % 128 * 128**byte_index
        if byte < 128 and zigzag < 2**32:
            return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    raise ValueError("oversized varint")


def parse_json(document):
    """Parse strict JSON, keeping numbers as their original strings. Return None if invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            document, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None


def scalar(value):
    if isinstance(value, bool):
        return json.dumps(value)
    return value if isinstance(value, str) else None


def validate_request(body):
    """Return (rejection reason, None) for an invalid request, otherwise (None, message fields)."""
    payload = parse_json(body)
    if not isinstance(payload, dict):
        return "malformed", None
    if set(payload) - set(MESSAGE_FIELDS):
        return "unknown_field", None
    if any(isinstance(value, (dict, list)) for value in payload.values()):
        return "bad_type", None
    for name in MESSAGE_FIELDS:
        if payload.get(name) is None:
            return f"missing_{name}", None
    return None, tuple(scalar(payload[name]) for name in MESSAGE_FIELDS)


def serialize_json(members):
    """Serialize (name, value) pairs as compact JSON with uppercase hex in Unicode escapes."""

    def quote(value):
        if value is None:
            return "null"
        escaped = (json.dumps(char, ensure_ascii=False)[1:-1] for char in value)
        return '"' + "".join(part[:2] + part[2:].upper() for part in escaped) + '"'

    return "{" + ",".join(f'"{name}":{quote(value)}' for name, value in members) + "}"


def murmur2(raw):
    multiplier, mask = 0x5BD1E995, 2**32 - 1
    state = 0x9747B28C ^ len(raw)
    aligned_length = len(raw) - len(raw) % 4
    for (word,) in struct.iter_unpack("<I", raw[:aligned_length]):
        word = word * multiplier & mask
        state = (state * multiplier ^ (word ^ word >> 24) * multiplier) & mask
    if raw[aligned_length:]:
        state = (
            state ^ int.from_bytes(raw[aligned_length:], "little")
        ) * multiplier & mask
    state = (state ^ state >> 13) * multiplier & mask
    return state ^ state >> 15


def get_partition_for_key(key, num_partitions):
    return murmur2(key.encode()) % 2**31 % num_partitions

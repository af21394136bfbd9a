"""Tests for framed Avro encoding and decoding. All corrupt bytes are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from logloom.batch.rewriting import migrate_log
from logloom.functions.avro import encode_framed_value
from logloom.operators.avro_logs import decode_avro_log
from logloom.schemas import (
    DETAILED_PERSON,
    MESSAGE,
    PERSON,
    PRIORITY_MESSAGE,
    SUBSCRIBER,
)
from logloom.sources import registry
from logloom.sources.avro_source import AvroSource
from logloom.sources.logs import ParquetLog
from logloom.sources.registry import Registry
from tests.support import wire
from tests.support.samples import SCHEMAS_BY_ID, REGISTRY, land, create_log_df, record
from tests.support.tables import collect_sorted_rows


def encode(spark, record_type, rows):
    schema = ", ".join(f"{field.column} {field.kind}" for field in record_type.fields)
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema)
        .select(encode_framed_value(record_type))
        .collect()
    ]


def decode(spark, record_type, values, schema_registry=REGISTRY):
    log_df = create_log_df(
        spark, [record(offset, None, value) for offset, value in enumerate(values)]
    )
    decoded_df = decode_avro_log(log_df, record_type, schema_registry)
    return [
        row[1:]
        for row in collect_sorted_rows(
            decoded_df, "offset_no", "verdict", *record_type.columns
        )
    ]


@pytest.mark.parametrize(
    ("kind", "fields", "written"),
    [
        (
            PERSON,
            ("id-2", "ivan", "ivanov"),
            "00000000010869642D32086976616E0C6976616E6F76",
        ),
        (
            MESSAGE,
            ("id-1", "from-1", "to-1", "text-1"),
            "00000000030869642D310C66726F6D2D3108746F2D310C746578742D31",
        ),
        (SUBSCRIBER, ("", "é", -(2**31), False), "00000000020004C3A9FFFFFFFF0F00"),
        (SUBSCRIBER, ("a" * 64, "", 23, True), "00000000028001" + "61" * 64 + "002E01"),
    ],
)
def test_encodes_and_decodes_known_bytes(spark, kind, fields, written):
    assert encode(spark, kind, [fields]) == [bytes.fromhex(written)]
    assert decode(spark, kind, [bytes.fromhex(written)]) == [("ok", *fields)]


def test_ints_and_string_lengths_round_trip_at_varint_boundaries(spark):
    boundaries = [
        2**bits + delta for bits in (6, 13, 20, 27) for delta in (-1, 0, 1)
    ] + [0, 2**31 - 1]
    rows = [
        ("x" * boundary if boundary < 2**21 else "", "é", sign * boundary, True)
        for boundary in boundaries
        for sign in (1, -1)
    ]
    values = encode(spark, SUBSCRIBER, rows)
    assert values == [wire.encode_avro_frame(2, *row) for row in rows]
    assert decode(spark, SUBSCRIBER, values) == [("ok", *row) for row in rows]


def test_encoding_returns_null_if_any_field_is_null(spark):
    rows = [(None, "n", 1, True), ("i", "n", None, True), ("i", "n", 1, None)]
    assert encode(spark, SUBSCRIBER, rows) == [None, None, None]


def test_reports_first_decode_error(spark):
    partial_frame = wire.encode_avro_frame(2, "id", "name")
    expected_verdicts = {
        None: "tombstone",
        b"": "bad_header",
        b"\0\0\0\2": "bad_header",
        b"\1" + partial_frame[1:]: "bad_header",
        wire.encode_avro_frame(-1, "x"): "unknown_schema",
        wire.encode_avro_frame(1): "wrong_schema",
        wire.encode_avro_frame(2): "bad_body",
        wire.encode_avro_frame(2, -1, "name", 1, True): "bad_body",
        wire.encode_avro_frame(2, 2**31 - 1): "bad_body",
        partial_frame + b"\x02": "bad_body",
        partial_frame + b"\xff\xff\xff\xff\x1f\x01": "bad_body",
        partial_frame + b"\x80\x80\x80\x80\x80\x00\x01": "bad_body",
        partial_frame + b"\x82\x80\x80\x80\x00\x02 and more": "ok",
    }
    decoded = decode(spark, SUBSCRIBER, expected_verdicts)
    assert [row[0] for row in decoded] == list(expected_verdicts.values())
    assert {row[1:] for row in decoded} == {(None,) * 4, ("id", "name", 1, False)}


def test_decoding_fuzzed_frames_matches_reference_decoder(spark):
    rng = random.Random(3)
    values = []
    for _ in range(5000):
        value = bytearray(
            rng.choice(
                [
                    wire.encode_avro_frame(2, "é😀", "Ann", 300, True),
                    wire.encode_avro_frame(-7, "t", True, 5, "n", "i"),
                ]
            )
        )
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(value))
            value[index : index + rng.randrange(3)] = rng.choices(
                b"\0\1\2\x80\xed\xff", k=rng.randrange(5)
            )
        values.append(bytes(value))
    reference_results = (
        wire.decode_avro_frame(value, wire.SUBSCRIBER, SCHEMAS_BY_ID)
        for value in values
    )
    expected = [
        (verdict, *map(fields.get, wire.SUBSCRIBER))
        for verdict, fields in reference_results
    ]
    assert decode(spark, SUBSCRIBER, values) == expected


def test_decodes_tombstone_only_batch(spark):
    assert decode(spark, PERSON, [None]) == [("tombstone", None, None, None)]


def test_uses_defaults_for_missing_or_type_mismatched_fields(spark):
    values = [
        wire.encode_avro_frame(11, "Lee", "Ann", "p1"),
        wire.encode_avro_frame(13, "1980", True, "p2", "Bo", "Ek", "M"),
    ]
    assert decode(spark, DETAILED_PERSON, values) == [
        ("ok", "p1", "Ann", "", "Lee", -1, False),
        ("ok", "p2", "Bo", "M", "Ek", -1, True),
    ]


def test_migration_is_idempotent(spark, at):
    schema_registry = Registry(
        {**SCHEMAS_BY_ID, **Registry.of(PRIORITY_MESSAGE).layouts}
    )

    def migrate(source_name, sink_name):
        source = AvroSource(ParquetLog(at(source_name)), schema_registry, strict=True)
        migrate_log(spark, source, PRIORITY_MESSAGE, ParquetLog(at(sink_name)))
        return ParquetLog(at(sink_name)).read(spark)

    land(
        at("mixed"),
        [record(0, b"\xff", wire.encode_avro_frame(3, "m", "a", "b", b"\xff"))],
    )
    migrated_df = migrate("mixed", "once")
    assert collect_sorted_rows(migrated_df, "rec_key", "rec_value") == [
        (b"\xff", wire.encode_avro_frame(70001, "m", "a", "b", 3, "\ufffd", False))
    ]
    assert collect_sorted_rows(migrate("once", "twice")) == collect_sorted_rows(
        migrated_df
    )


def test_registry_accepts_annotated_types_and_rejects_changed_field_types(spark):
    def build_schema_json(lastname_type):
        return (
            '{"fields": [{"name": "id", "type": {"type": "string", "avro.java.string": "String"}},'
            f'{{"name": "name", "type": "string"}}, {{"name": "lastname", "type": {lastname_type}}}]}}'
        )

    schema_registry = Registry.from_schemas(
        {
            1: build_schema_json('"string"'),
            2: build_schema_json('["null", "string"]'),
            3: '"string"',
        }
    )
    values = [
        wire.encode_avro_frame(schema_id, "p", "Ann", "Lee") for schema_id in (1, 2, 3)
    ]
    assert [row[0] for row in decode(spark, PERSON, values, schema_registry)] == [
        "ok",
        "wrong_schema",
        "wrong_schema",
    ]


def test_rejects_oversized_registry(spark, monkeypatch):
    monkeypatch.setattr(registry, "MAX_SCHEMAS", 2)
    schemas_df = spark.range(3).select(
        F.col("id").alias("schema_id"), F.lit("{}").alias("schema_json")
    )
    with pytest.raises(ValueError, match="more than 2 schemas"):
        Registry.from_table(schemas_df)

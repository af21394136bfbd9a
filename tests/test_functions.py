"""Tests for text, count and partitioning expressions. All malformed bytes are synthetic."""

import random

from logloom.functions.binary import bytes_to_count, count_to_bytes, key_partition
from logloom.functions.text import anagram_key, as_text, upper_case
from tests.support import wire


def apply_column_function(spark, column_fn, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_anagram_keys_ignore_only_order_and_spaces(spark):
    cases = {
        "magic": "acgim",
        "ci gma": "acgim",
        "Magic": "Macgi",
        "": "",
        "  ": "",
        "b\ta": "\tab",
        "😁\uffff😀": "\uffff😀😁",
        None: None,
    }
    assert apply_column_function(spark, anagram_key, "STRING", cases) == list(
        cases.values()
    )


def test_upper_case_uses_full_unicode_mapping_regardless_of_locale(spark):
    cases = {
        "magic": "MAGIC",
        "straße ﬁn": "STRASSE FIN",
        "éi": "ÉI",
        "": "",
        None: None,
    }
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert apply_column_function(spark, upper_case, "STRING", cases) == list(
            cases.values()
        )
    finally:
        locale.setDefault(original_locale)


def test_malformed_utf8_decoding_matches_python(spark):
    rng = random.Random(1)
    edge_case_bytes = (
        b"A\x00\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5\xff"
    )
    values = [
        bytes(rng.choices(edge_case_bytes, k=rng.randrange(7))) for _ in range(3000)
    ] + [None]
    assert apply_column_function(spark, as_text, "BINARY", values) == [
        wire.text(value) for value in values
    ]


def test_counts_round_trip_across_bigint_range(spark):
    counts = [0, 2, -1, 2**53 + 1, 2**63 - 1, -(2**63)]
    encoded = apply_column_function(spark, count_to_bytes, "BIGINT", counts)
    assert encoded == [wire.encode_count(count) for count in counts]
    invalid_values = [None, b"", b"\0" * 7, b"\xff" * 9]
    assert (
        apply_column_function(spark, bytes_to_count, "BINARY", encoded + invalid_values)
        == counts + [None] * 4
    )


def test_key_partition_matches_kafka_default_partitioner(spark):
    keys = ["abc", "", "a", "ab", "abcd", "é", "straße 😀", "x" * 1001]
    partitions = apply_column_function(
        spark, lambda key: key_partition(key, 2**31), "STRING", keys
    )
    assert partitions[0] == 479470107
    assert partitions == [wire.get_partition_for_key(key, 2**31) for key in keys]

"""Expressions for serializing 8-byte counts and hash-partitioning keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_BYTES = 8

# Ships with Spark. It hashes a string's UTF-8 bytes with the seed that Kafka producers use.
_MURMUR2_CLASS = "org.apache.commons.codec.digest.MurmurHash2"
_POSITIVE_INT_MASK = 0x7FFFFFFF


def count_to_bytes(count: Column | str) -> Column:
    """Encode a signed 64-bit integer as 8 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(count), 2 * COUNT_BYTES, "0"))


def bytes_to_count(value: Column | str) -> Column:
    """Decode 8 big-endian bytes as a signed integer, or return null for any other length."""
    return F.when(
        F.octet_length(value) == COUNT_BYTES, F.conv(F.hex(value), 16, -10).cast("long")
    )


def key_partition(key_text: Column | str, num_partitions: int) -> Column:
    """Return the partition that Kafka's default partitioner assigns to a non-null string key."""
    key_hash = F.java_method(F.lit(_MURMUR2_CLASS), F.lit("hash32"), key_text).cast(
        "long"
    )
    return key_hash.bitwiseAND(_POSITIVE_INT_MASK) % num_partitions

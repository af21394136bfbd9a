"""Probabilistic sketches for large key sets: cardinality, top-k, frequency and membership."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import utc_day
from logloom.sinks.tables import AppendTable

# Theta sketches keep the 2^14 smallest hashes: exact up to that many keys, then within about 0.8%.
_HLL_PRECISION_BITS = 14

# Number of keys tracked by the top-k sketch. Keeps the count error under 0.1% of all records.
_MAX_TRACKED_KEYS = 4096

# At this size, the count-min error exceeds 0.1% of all records for fewer than 1 key in 4000.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 8192

# 16 bits per key, with 5 set in one 64-bit word, gives a Bloom filter about 0.5% false positives.
_KEYS_PER_WORD = 4
_BITS_SET_PER_KEY = 5
_BLOOM_FILTER_SCHEMA = "words BIGINT, word_no BIGINT, bits BIGINT"


def approx_distinct_keys(df: DataFrame, group: Sequence[str], key: str) -> DataFrame:
    """Count ``records`` and distinct keys (``approx_entries``) per group without shuffling keys."""
    return df.groupBy(*group).agg(
        F.count("*").alias("records"),
        F.theta_sketch_estimate(_distinct_sketch(key)).alias("approx_entries"),
    )


def approx_weekly_senders(messages: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct senders for each day with messages.

    Each message updates one daily sketch; the weekly estimate is the union of seven sketches.
    """
    daily_sketches = (
        messages.filter("created_at IS NOT NULL")
        .groupBy(utc_day("created_at").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            _distinct_sketch("msg_from").alias("senders"),
        )
    )
    return (
        daily_sketches.withColumn(
            "sent_day", F.expr("explode(transform(sequence(0, 6), n -> day + n))")
        )
        .groupBy("sent_day")
        .agg(
            F.expr("max(messages) FILTER (WHERE day = sent_day) AS messages"),
            F.expr(
                "max(theta_sketch_estimate(senders)) FILTER (WHERE day = sent_day)"
            ).alias("approx_day_senders"),
            F.theta_sketch_estimate(
                F.theta_union_agg("senders", _HLL_PRECISION_BITS)
            ).alias("approx_week_senders"),
        )
        .filter("messages IS NOT NULL")
    )


def find_frequent_keys(
    df: DataFrame, group: Sequence[str], key: str, min_share: float
) -> DataFrame:
    """Find keys with roughly ``min_share`` or more of a group's records, without shuffling keys."""
    top_k = int(1 / min_share) + 1
    return (
        df.groupBy(*group)
        .agg(
            F.count("*").alias("records"),
            F.expr(
                f"approx_top_k({key}, {top_k}, {max(top_k, _MAX_TRACKED_KEYS)}) AS leaders"
            ),
        )
        .select(*group, "records", F.inline("leaders").alias(key, "approx_records"))
        .filter(F.col("approx_records") >= min_share * F.col("records"))
    )


def count_min_sketch(keyed_df: DataFrame) -> DataFrame:
    """Build a fixed-size count-min sketch of ``key_text``, in batch or streaming."""
    cells = keyed_df.filter("key_text IS NOT NULL").select(
        _cells("key_text").alias("cell_no")
    )
    return cells.groupBy("cell_no").agg(F.count("*").alias("total"))


def estimate_counts(keys: DataFrame, sketch: DataFrame) -> DataFrame:
    """Return an ``approx_count`` for each ``key_text``. Counts are never underestimated."""
    # Safe to broadcast: the sketch has at most COUNT_MIN_DEPTH * COUNT_MIN_WIDTH rows.
    return (
        keys.select("key_text", _cells("key_text").alias("cell_no"))
        .join(F.broadcast(sketch), "cell_no", "left")
        .groupBy("key_text")
        .agg(F.expr("min(coalesce(total, 0)) AS approx_count"))
    )


def save_bloom_filter(df: DataFrame, key: str, path: str) -> None:
    """Save a Bloom filter of a column's values, superseding any existing filter at ``path``.

    The filter is a table of 64-bit words, and each key maps to one word. It is built with an
    aggregation and probed with a join, so it never has to fit in one machine's memory.
    """
    num_words = df.count() // _KEYS_PER_WORD + 1
    filter_df = df.groupBy(_bloom_word_index(key, num_words)).agg(
        F.bit_or(_bloom_bit_mask(key)).alias("bits")
    )
    AppendTable(path, _BLOOM_FILTER_SCHEMA).append(
        filter_df.withColumn("words", F.lit(num_words))
    )


def probe_bloom_filter(df: DataFrame, key: str, path: str) -> DataFrame:
    """Return each distinct key with a ``maybe_stored`` flag, which has no false negatives."""
    filter_df = _read_latest_filter(df.sparkSession, path)
    first_row = filter_df.select("words").first()
    num_words = first_row.words if first_row else 1
    probe_df = df.select(key).distinct().select(key, _bloom_word_index(key, num_words))
    missing_bits = _bloom_bit_mask(key).bitwiseAND(F.expr("~coalesce(bits, 0)"))
    return probe_df.join(filter_df, "word_no", "left").select(
        key, (missing_bits == 0).alias("maybe_stored")
    )


def _distinct_sketch(key: str) -> Column:
    """Build a theta sketch, hashing keys first because the sketch would skip empty ones."""
    return F.theta_sketch_agg(F.xxhash64(key), _HLL_PRECISION_BITS)


def _cells(key: str) -> Column:
    cell_exprs = (
        f"{row * COUNT_MIN_WIDTH} + pmod(xxhash64({row}, {key}), {COUNT_MIN_WIDTH})"
        for row in range(COUNT_MIN_DEPTH)
    )
    return F.expr(f"explode(array({', '.join(cell_exprs)}))")


def _read_latest_filter(spark: SparkSession, path: str) -> DataFrame:
    filter_table = AppendTable(path, _BLOOM_FILTER_SCHEMA)
    if not filter_table.commit_count(spark):
        raise FileNotFoundError(f"no filter is saved at {path}")
    return filter_table.read_last(spark)


def _bloom_word_index(key: str, num_words: int) -> Column:
    return F.expr(f"pmod(xxhash64({key}), {num_words}L) AS word_no")


def _bloom_bit_mask(key: str) -> Column:
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {6 * n}) & 63))"
        for n in range(_BITS_SET_PER_KEY)
    )
    return F.expr(" | ".join(bit_exprs))

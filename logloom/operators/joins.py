"""Equi-joins that salt skewed keys to spread them across tasks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of rows per salt bucket of a skewed key.
ROWS_PER_SLICE = 50_000

# Minimum target bucket size as a fraction of all rows. Fewer than 100,000 keys can therefore need
# multiple buckets, which bounds the broadcast table of skewed keys (two numbers per key).
MIN_SLICE_SHARE = 1e-5

# Caps a batch's broadcast Bloom filter at 4 million words. The false positive rate is about
# 1 in 500 with 10 million keys, and 1 in 35 with 30 million.
FILTER_WORD_BITS = 22


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
    keys_from: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Joins a potentially skewed DataFrame to a lookup table with few rows per key.

    ``lookup`` is broadcast if it fits the session's threshold. Otherwise skewed keys are salted by
    hashing ``salt_cols``, which should distinguish rows within a key, and only those keys' lookup
    rows are replicated to every bucket. ``how`` must be an inner, left, semi or anti join.
    ``keys_from`` is a cheaper DataFrame with the same keys as ``df``, used to count them. ``hashed``
    requests a shuffle hash join, which holds each lookup partition in memory and avoids sorting.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    salter = _SkewSalter("_slice", df if keys_from is None else keys_from, on)
    replicated = (
        salter.copy(lookup).hint("shuffle_hash") if hashed else salter.copy(lookup)
    )
    return (
        salter.deal(df, salt_cols).join(replicated, [*on, "_slice"], how).drop("_slice")
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_salt_cols: Sequence[str],
    right_salt_cols: Sequence[str],
) -> DataFrame:
    """Inner-joins two potentially skewed DataFrames, pairing all left and right buckets per key."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(on))
    left_salter = _SkewSalter("_row", left, on)
    right_salter = _SkewSalter("_column", right, on)
    left = right_salter.copy(left_salter.deal(left, left_salt_cols))
    right = left_salter.copy(right_salter.deal(right, right_salt_cols))
    return left.join(right, [*on, "_row", "_column"]).drop("_row", "_column")


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Returns a superset of the rows in a stored table whose keys occur in a batch.

    A Bloom filter of the batch's keys is applied as the table is scanned, so shuffle size scales
    with the batch rather than the table. Each key sets four bits of one word, and only nonzero
    words are broadcast. A table small enough to broadcast is returned unfiltered.
    """
    if fits_broadcast(table):
        return table
    key_hash = _key_hash(table, on)
    word_index = F.shiftrightunsigned(key_hash, 64 - FILTER_WORD_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(4)
    )
    bit_masks = (
        F.call_function("shiftleft", F.expr("1L"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = batch.groupBy(word_index.alias("_word_no")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word_no")) & (
        key_mask.bitwiseAND(F.expr("~_bits")) == 0
    )
    return table.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size of a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hashes join keys as ``df``'s types, so equal values such as 1 and 1L match on both sides."""
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in on))


class _SkewSalter:
    """Computes the bucket count for each skewed key in a DataFrame and salts both sides of a join.

    Keys are tracked by hash. Collisions are harmless: colliding keys just share a bucket count.
    """

    def __init__(self, output_col: str, df: DataFrame, on: Sequence[str]):
        self._column = output_col
        self._key_hash = _key_hash(df, on)
        key_counts = df.groupBy(self._key_hash.alias("_key_hash")).agg(
            F.count("*").alias("_rows")
        )
        total_rows = key_counts.agg(F.sum("_rows")).scalar()
        num_buckets = F.ceil(
            F.col("_rows")
            / F.greatest(F.lit(ROWS_PER_SLICE), total_rows * MIN_SLICE_SHARE)
        )
        self._crowded = F.broadcast(
            key_counts.select("_key_hash", num_buckets.alias("_slices")).filter(
                "_slices > 1"
            )
        )

    def deal(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Assigns each row to one of its key's salt buckets by hashing ``salt_cols``."""
        return self._salt(
            df, F.pmod(F.xxhash64(*salt_cols), F.expr("coalesce(_slices, 1)"))
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicates each row to all of its key's salt buckets."""
        return self._salt(df, F.expr("explode(sequence(0L, coalesce(_slices, 1) - 1))"))

    def _salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key_hash", self._key_hash)
            .join(self._crowded, "_key_hash", "left")
            .select(*df.columns, salt.alias(self._column))
        )

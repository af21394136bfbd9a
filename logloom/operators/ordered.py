"""Order-dependent operations that stay parallel on skewed groups.

A window over a whole group would run in a single task. Here an ordering is a list of columns
ending in a unique integer, such as an offset. Splitting that integer into blocks bounds the number
of rows sorted together, and only one summary row per block is exchanged between blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import get_shuffle_partitions

# A block of a dense sequence holds at most 65,536 rows.
BLOCK_BITS = 16

# Number of blocks per task when splitting a sparse sequence.
_BALANCED_BLOCKS_PER_TASK = 4

# Rows sampled per range when choosing boundaries. Balances range sizes to within about 10%.
_SAMPLES_PER_RANGE = 100


def block_number(sequence_col: Column | str) -> Column:
    """Return the block number for an offset or other sequence number."""
    return F.shiftright(sequence_col, BLOCK_BITS)


def compute_range_boundaries(
    df: DataFrame, order_cols: Sequence[str], num_ranges: int
) -> list[tuple[int, ...]]:
    """Return the lower bounds of up to ``num_ranges`` similar-sized ranges, omitting the first."""
    if num_ranges == 1:
        return []
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(df.count(), 1))
    sample = df.select(*order_cols).sample(fraction, seed=0).toArrow()
    sorted_sample = sample.sort_by([(name, "ascending") for name in order_cols])
    indices = {len(sorted_sample) * i // num_ranges for i in range(num_ranges)} - {0}
    return sorted(
        {
            tuple(sorted_sample[name][index].as_py() for name in order_cols)
            for index in indices
        }
    )


def balanced_block_number(df: DataFrame, sequence_col: str) -> Column:
    """Return ascending block numbers that distribute rows evenly, regardless of sequence gaps."""
    boundaries = compute_range_boundaries(
        df,
        [sequence_col],
        _BALANCED_BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession),
    )
    literals = ", ".join(f"{start}L" for (start,) in boundaries)
    strides = ", ".join(
        str(1 << step) for step in range(len(boundaries).bit_length(), -1, -1)
    )
    return F.expr(
        f"""aggregate(array({strides}), 0, (block, stride) ->
        if(get(array({literals}), block + stride - 1) <= {sequence_col}, block + stride, block))"""
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key. Each task shuffles at most one row per key."""
    return _extreme_per_key(df, key, order_cols, F.min)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key. Each task shuffles at most one row per key."""
    return _extreme_per_key(df, key, order_cols, F.max)


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    group: Sequence[str],
    order_cols: Sequence[str],
    blocks: Column | None = None,
) -> DataFrame:
    """Add a running aggregate (``F.sum``, ``F.min`` or ``F.max``) of ``value`` over preceding rows.

    The result is null for a group's first row. The aggregate of earlier blocks is prepended to each
    block as one extra row, so the input is read twice, shuffled once and never joined. For sparse
    sequences, pass ``blocks`` from :func:`balanced_block_number`.
    """
    *prefix_cols, sequence_col = order_cols
    block_key = [*group, *prefix_cols, "_block"]
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*group)
        .orderBy(*prefix_cols, "_block")
        .rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(*block_key)
        .orderBy(sequence_col)
        .rowsBetween(*preceding_frame)
    )

    blocks = block_number(sequence_col) if blocks is None else blocks
    blocked_df = df.withColumns({"_block": blocks, "_value": value})
    carry_df = (
        blocked_df.groupBy(*block_key)
        .agg(agg_func(F.col("_value")).alias("_value"))
        .withColumn("_value", agg_func(F.col("_value")).over(block_window))
        .filter("_value IS NOT NULL")
    )
    return (
        blocked_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumn(name, agg_func(F.col("_value")).over(row_window))
        .filter(F.col(sequence_col).isNotNull())
        .drop("_block", "_value")
    )


def with_group_offset(
    df: DataFrame,
    name: str,
    group: Sequence[str],
    order_cols: Sequence[str],
    size: Column | None = None,
    blocks: Column | None = None,
) -> DataFrame:
    """Add a zero-based offset within each group. Each row advances it by ``size`` (default 1)."""
    size = F.lit(1) if size is None else size
    offsets_df = with_preceding_aggregate(
        df, name, F.sum, size.cast("long"), group, order_cols, blocks
    )
    return offsets_df.fillna(0, [name])


def _extreme_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [column for column in df.columns if column not in (*key, *order_cols)]
    selected_row = agg_func(F.struct(*order_cols, *other_cols)).alias("_chosen")
    return (
        df.groupBy(*key).agg(selected_row).select(*key, "_chosen.*").select(*df.columns)
    )

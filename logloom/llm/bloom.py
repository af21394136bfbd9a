"""A blocked Bloom filter, built and probed with built-in Spark functions.

Each key sets one bit in each of the eight 64-bit words of one block, so a probe is a single lookup.
Use it to prefilter a join: only rows that might match need to be shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.frames import unwrap_rows, wrap_rows
from logloom.workspace import materialize

# Caps the broadcast filter's bit array at 32 MiB. Beyond 16 million keys the false positive rate
# rises and more rows reach the join, but there are never false negatives.
MAX_BLOCKS = 1 << 19

_WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))


@dataclass(frozen=True)
class BlockedBloom:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, listed: DataFrame, key: str, bits_per_key: float = 16
    ) -> "BlockedBloom":
        """Build a filter from a key column. 16 bits per key gives about 0.1% false positives."""
        required_blocks = math.ceil(
            listed.count() * bits_per_key / (64 * len(_WORD_COLUMNS))
        )
        n_blocks = min(max(required_blocks, 1), MAX_BLOCKS)
        word_aggs = (
            F.bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS)
        )
        hashed_df = listed.select(key).withColumns(_hash_columns(F.col(key), n_blocks))
        return cls(materialize(hashed_df.groupBy("block_no").agg(*word_aggs)), n_blocks)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches.

        ``key`` must have the same data type as the column the filter was built from.
        """
        probed_df = wrap_rows(df, **_hash_columns(key, self.n_blocks)).join(
            F.broadcast(self.blocks), "block_no", "left"
        )
        bit_checks = (
            F.col(word).bitwiseAND(_bit_mask(i)) != 0
            for i, word in enumerate(_WORD_COLUMNS)
        )
        might_contain = F.coalesce(
            reduce(lambda acc, x: acc & x, bit_checks), F.lit(False)
        )
        return unwrap_rows(probed_df.filter(might_contain)), unwrap_rows(
            probed_df.filter(~might_contain)
        )


def _hash_columns(key: Column, n_blocks: int) -> dict[str, Column]:
    return {
        "block_no": F.pmod(F.xxhash64(key), F.lit(n_blocks)),
        "bit_places": F.xxhash64(F.lit(1), key),
    }


def _bit_mask(place: int) -> Column:
    return F.expr(f"shiftleft(1L, int(shiftright(bit_places, {6 * place}) & 63))")

"""A keyed permutation of mixed-radix symbol strings, implemented as a Spark SQL expression.

Uses an alternating Feistel network (Black and Rogaway 2002). Rounds alternate between even and odd
positions, adding a keyed hash of the other half modulo each position's radix. The mapping is a
format-preserving bijection, and is inverted by subtracting in reverse round order.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 10


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


@dataclass(frozen=True)
class Feistel:
    """A keyed Feistel permutation. Each ``domain`` gets its own permutation under the same key."""

    key: str = field(repr=False)
    domain: str
    inverse: bool = False

    def __call__(self, symbols: Column, radices: Column) -> Column:
        """Permute an ``ARRAY<INT>``. Each element must be less than its entry in ``radices``."""
        rounds = list(range(FEISTEL_ROUNDS))[:: -1 if self.inverse else 1]
        return bind(
            radices,
            lambda bound_radices: F.aggregate(
                F.lit(rounds),
                symbols.cast("ARRAY<INT>"),
                lambda state, round_index: self._step(
                    state, round_index, bound_radices
                ),
            ),
        )

    def digits(self, symbols: Column) -> Column:
        return self(symbols, F.array_repeat(F.lit(10), F.size(symbols)))

    def _step(self, state: Column, round_index: Column, radices: Column) -> Column:
        subkey = hashlib.sha256(f"{self.domain}:{self.key}".encode()).hexdigest()
        fixed_half = F.filter(state, lambda _, pos: (pos + round_index) % 2 == 1)
        message = F.concat(
            F.array(round_index, F.size(radices)), radices, fixed_half
        ).cast("ARRAY<STRING>")
        sign = -1 if self.inverse else 1

        def shift_symbol(seed: Column, symbol: Column, pos: Column) -> Column:
            digest = F.sha2(F.concat_ws(",", seed, pos.cast("string")), 256)
            shift = F.conv(F.left(digest, F.lit(15)), 16, 10).cast("long")
            shifted = F.pmod(symbol + sign * shift, radices[pos]).cast("int")
            return F.when((pos + round_index) % 2 == 0, shifted).otherwise(symbol)

        return bind(
            F.concat_ws(",", F.lit(subkey), message),
            lambda seed: F.transform(
                state, lambda symbol, pos: shift_symbol(seed, symbol, pos)
            ),
        )

"""A keyed permutation of mixed-radix numbers, using only built-in Spark functions."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from epiledger.llm.expressions import let

ROUNDS = 10
# 48 hash bits make modulo bias negligible for every radix in use.
_HEX_DIGITS = 12


@dataclass(frozen=True)
class Feistel:
    """An alternating Feistel network with keyed SHA-256 as its round function.

    The two halves are the symbols at even and odd indices. Each round adds a hash of one half to
    every symbol in the other, modulo that symbol's radix. The domain is therefore exactly the valid
    values of a format, so no cycle walking is needed. Set `backwards` to apply the inverse.
    """

    key: str = field(repr=False)
    domain: str
    backwards: bool = False

    def __call__(self, symbols: Column, radices: Column) -> Column:
        """Apply the permutation to an integer array where `0 <= symbols[i] < radices[i]`."""
        round_order = list(range(ROUNDS))[:: -1 if self.backwards else 1]
        return let(
            radices,
            lambda radix_values: F.aggregate(
                F.lit(round_order),
                symbols.cast("array<int>"),
                lambda state, round_number: self._round(
                    state, radix_values, round_number
                ),
            ),
        )

    def _round(self, state: Column, radices: Column, round_number: Column) -> Column:
        def in_active_half(index: Column) -> Column:
            return index % 2 == round_number % 2

        def update_state(seed: Column) -> Column:
            def shift_symbol(symbol: Column, index: Column) -> Column:
                digest = F.sha2(F.concat(seed, index.cast("string")), 256)
                step = F.conv(digest.substr(1, _HEX_DIGITS), 16, 10).cast("bigint")
                shifted = F.pmod(
                    symbol - step if self.backwards else symbol + step, radices[index]
                )
                return F.when(in_active_half(index), shifted.cast("int")).otherwise(
                    symbol
                )

            return F.transform(state, shift_symbol)

        subkey = hashlib.sha256(f"{self.domain}\0{self.key}".encode()).hexdigest()
        inactive_half = F.filter(state, lambda _, index: ~in_active_half(index))
        message = F.concat(F.array(round_number), radices, inactive_half).cast(
            "array<string>"
        )
        return let(F.sha2(F.concat_ws(",", F.lit(subkey), message), 256), update_state)

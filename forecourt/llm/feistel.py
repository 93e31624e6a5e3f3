"""A keyed, format-preserving permutation implemented as a column expression.

A value is an array of symbols, each less than its own radix. Each round shifts the symbols at either the even or
the odd indices, modulo their radix, using a keyed SHA-256 of the other half. This is the alternating Feistel
network of Black and Rogaway (2002). It permutes exactly the format's domain, so no cycle walking is needed.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.binding import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher that encrypts with `key`, or decrypts if `inverse` is set."""

    key: str = field(repr=False)
    inverse: bool = False

    def __call__(self, symbols: Column, radices: Column, tweak: Column) -> Column:
        """Encrypt or decrypt an integer array. Each combination of `tweak` and `radices` has its own permutation."""

        def apply_round(state: Column, round_idx: Column, radix: Column) -> Column:
            def is_active(idx: Column) -> Column:
                return idx % 2 == round_idx % 2

            def shift_symbol(value: Column, idx: Column, digest: Column) -> Column:
                shift = F.pmod(F.xxhash64(digest, idx), radix[idx]).cast("int")
                shifted = F.pmod(
                    value - shift if self.inverse else value + shift, radix[idx]
                )
                return F.when(is_active(idx), shifted).otherwise(value)

            inactive_half = F.filter(state, lambda _, idx: ~is_active(idx))
            hash_inputs = (
                col.cast("string")
                for col in (F.lit(self.key), round_idx, radix, inactive_half, tweak)
            )
            round_hash = F.sha2(F.concat_ws("|", *hash_inputs), 256)
            return let(
                round_hash,
                lambda digest: F.transform(
                    state, lambda value, idx: shift_symbol(value, idx, digest)
                ),
            )

        rounds = (
            F.sequence(F.lit(ROUNDS - 1), F.lit(0))
            if self.inverse
            else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
        )
        initial = symbols.cast("array<int>")
        return let(
            radices,
            lambda radix: F.aggregate(
                rounds, initial, lambda state, i: apply_round(state, i, radix)
            ),
        )

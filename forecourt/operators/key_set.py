"""Split a large table by key membership without shuffling the non-matching rows.

Small key sets are broadcast directly. Larger ones are broadcast as a Bloom filter within the same size limit, and
only rows that pass it are shuffled for an exact join. The false positive rate is under 1% up to 20 million keys,
and a third at 100 million. A saturated filter hurts performance but never changes the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lookup import BROADCAST_BYTES, lookup, estimate_broadcast_bytes
from forecourt.storage.scratch import materialize

# Size of the bitmaps produced by `bitmap_construct_agg`. All bits for a key are set in the same bitmap.
BITMAP_BYTES = 4096
BYTES_PER_KEY = 4
BITS_SET_PER_KEY = 3


class KeySet:
    """The distinct rows of `keys`, for null-safe matching against columns with the same names and types.

    Broadcast size is limited to `most_bytes` or one bitmap, whichever is larger.
    """

    def __init__(self, keys: DataFrame, most_bytes: int | None = None):
        most_bytes = BROADCAST_BYTES if most_bytes is None else most_bytes
        self.keys = materialize(keys.distinct())
        self._bitmaps = None
        if estimate_broadcast_bytes(self.keys) <= most_bytes:
            return
        self._bitmap_count = max(
            min(self.keys.count() * BYTES_PER_KEY, most_bytes) // BITMAP_BYTES, 1
        )
        bits = self.keys.select(
            self._bitmap_number().alias("_number"),
            F.explode(F.array(*self._bits())).alias("bit"),
        )
        self._bitmaps = materialize(
            bits.groupBy("_number").agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._joined(df, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. With a Bloom filter, `df` is scanned twice."""
        unmatched = self._joined(df, "anti")
        return (
            unmatched
            if self._bitmaps is None
            else self._sifted(df, passing=False).union(unmatched)
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the matching rows, plus all rows of any Bloom filter false positive keys, without a shuffle."""
        return (
            self._joined(df, "semi")
            if self._bitmaps is None
            else self._sifted(df, passing=True)
        )

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that are not `candidates`, without a shuffle."""
        return (
            self._joined(df, "anti")
            if self._bitmaps is None
            else self._sifted(df, passing=False)
        )

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add `flag_col`, true for `candidates` and false for `ruled_out` rows, without a shuffle."""
        self._require_key_types(df)
        if self._bitmaps is None:
            keys = F.broadcast(self.keys.withColumn(flag_col, F.lit(True)))
            joined = lookup(df, keys, self.keys.columns, nulls_match=True)
        else:
            joined = df.join(
                F.broadcast(self._bitmaps.withColumn(flag_col, F.lit(True))),
                self._passes(),
                "left",
            )
        return joined.select(*df.columns, F.isnotnull(flag_col).alias(flag_col))

    def _require_key_types(self, df: DataFrame) -> None:
        if (actual_types := df.select(self.keys.columns).dtypes) != self.keys.dtypes:
            raise TypeError(
                f"The keys are {self.keys.dtypes}, but the rows have {actual_types}."
            )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        self._require_key_types(df)
        if self._bitmaps is None:
            return lookup(
                df, F.broadcast(self.keys), self.keys.columns, how, nulls_match=True
            )
        return lookup(
            self._sifted(df, passing=True),
            self.keys,
            self.keys.columns,
            how,
            nulls_match=True,
        )

    def _bitmap_number(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys.columns), F.lit(self._bitmap_count))

    def _bits(self) -> list[Column]:
        hashes = (
            F.xxhash64(F.lit(seed), *self.keys.columns)
            for seed in range(BITS_SET_PER_KEY)
        )
        return [F.pmod(key_hash, F.lit(BITMAP_BYTES * 8)) for key_hash in hashes]

    def _passes(self) -> Column:
        condition = self._bitmap_number() == F.col("_number")
        for bit in self._bits():
            byte = F.conv(
                F.hex(F.substring("_bitmap", F.shiftright(bit, 3).cast("int") + 1, 1)),
                16,
                10,
            )
            condition &= F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1
        return condition

    def _sifted(self, df: DataFrame, passing: bool) -> DataFrame:
        self._require_key_types(df)
        return df.join(
            F.broadcast(self._bitmaps), self._passes(), "semi" if passing else "anti"
        )

"""An exact similarity join for strings within a Levenshtein distance of two.

Each target is split into segments. Two edits affect at most two segments, so for some pair of segments the rest
of the target appears unchanged in the probe: the prefix at its start, the suffix at its end, and the middle
shifted by at most one character. A hash of that remainder is the blocking key. It covers nearly the whole string,
so names that only share a common word are never compared, and no match is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
# Shorter strings are split into single characters. The cap bounds the keys per string regardless of its length.
MAX_SEGMENTS = 24


def _with_blocking_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Emit a key per segment pair of a target `growth` shorter than `text_col`, with the middle offset by `shift`."""

    def segment_start(segment: str) -> str:
        return f"int(bigint({segment}) * size div pieces)"

    prefix = f"left({text_col}, {segment_start('one')})"
    middle = f"substr({text_col}, {segment_start('one + 1')} + shift + 1, {segment_start('other')} - {segment_start('one + 1')})"
    suffix = f"right({text_col}, size - {segment_start('other + 1')})"
    return (
        df.withColumn("size", F.expr(f"length({text_col}) - growth"))
        .filter("size >= 0")
        .withColumn("pieces", F.expr(f"greatest(2, least(size, {MAX_SEGMENTS}))"))
        .withColumn("one", F.expr("explode(sequence(0, pieces - 2))"))
        .withColumn("other", F.expr("explode(sequence(one + 1, pieces - 1))"))
        .selectExpr(
            text_col, f"xxhash64(size, one, other, {prefix}, {middle}, {suffix}) AS key"
        )
    )


def edit_distance_join(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return every `probe` and `target` pair within two edits, with its edit distance (`edits`)."""
    # Each of the two edited segments can lose a character, gain one, or keep its length.
    probe_variants = (
        probes.select("probe")
        .withColumn("shift", F.expr("explode(array(-1, 0, 1))"))
        .withColumn("growth", F.expr("explode(sequence(shift - 1, shift + 1))"))
    )
    unshifted_targets = targets.selectExpr("target", "0 AS shift", "0 AS growth")
    # Spark's size estimates miss that each string explodes into hundreds of keys; the hint prevents a broadcast.
    keyed_targets = _with_blocking_keys(unshifted_targets, "target").hint("merge")
    candidates = (
        _with_blocking_keys(probe_variants, "probe")
        .join(keyed_targets, "key")
        .drop("key")
        .distinct()
    )
    return candidates.withColumn(
        "edits", F.levenshtein("probe", "target", MAX_EDITS)
    ).filter("edits >= 0")

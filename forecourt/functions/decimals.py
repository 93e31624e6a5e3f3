"""Deterministic sums, means and ratios that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exceeds the range of every decimal column in the warehouse. Larger results are replaced with this sentinel,
# so that a downstream cast turns them into null and an audit can still distinguish overflow from missing values.
OVERFLOW_THRESHOLD = 10**15


def _decimal_sum(value: str) -> str:
    """Build the SQL for a decimal sum that is null only on overflow.

    Doubles of 1e16 and above are integers. They are summed separately at scale 0, and those outside the decimal
    range are summed as doubles, so that small values keep their precision when large ones cancel out.
    """
    small_sum = (
        f"try_sum(try_cast(IF(abs({value}) < 1e16, {value}, 0) AS decimal(38, 18)))"
    )
    large_sum = f"try_sum(IF(abs({value}) BETWEEN 1e16 AND 1e34, try_cast({value} AS decimal(38, 0)), 0))"
    huge_sum = f"sum(IF(abs({value}) > 1e34, {value}, 0))"
    return f"try_add({small_sum}, try_cast(try_add({large_sum}, try_cast({huge_sum} AS decimal(38, 0))) AS decimal(20, 0)))"


def _cap_overflow(result: str) -> str:
    return f"IF(abs({result}) < {OVERFLOW_THRESHOLD}, {result}, {OVERFLOW_THRESHOLD})"


def exact_sum(value: str) -> Column:
    """Aggregate function: sum doubles using their decimal representations; 0 if there are no values."""
    return F.expr(f"IF(count({value}) = 0, 0, {_cap_overflow(_decimal_sum(value))})")


def exact_mean(value: str) -> Column:
    """Aggregate function: average doubles using their decimal representations; null if there are no values."""
    mean = f"try_divide({_decimal_sum(value)}, count({value}))"
    return F.expr(f"IF(count({value}) = 0, NULL, {_cap_overflow(mean)})")


def total(value: str, where: str = "true") -> Column:
    """Aggregate function: sum over the rows matching `where`; 0 rather than null if there are no values."""
    return F.expr(f"coalesce(sum(IF({where}, {value}, NULL)), 0)")


def ratio(numerator: str, denominator: str) -> Column:
    """Divide `numerator` by `denominator` as doubles; null if `denominator` is 0 or null."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")

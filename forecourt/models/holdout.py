"""Train/holdout split for evaluating model accuracy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Predictions are rounded to this many decimals; further digits depend on floating-point summation order.
DECIMALS = 6


def held_out(code_col: str) -> Column:
    """Flag site or station codes ending in 0 or 1, which holds out about 20% of them with all their rows."""
    return F.expr(f"coalesce(right({code_col}, 1) IN ('0', '1'), false)")


def select_training_rows(examples: DataFrame) -> DataFrame:
    """Return the examples that have a `label` and are not `held_out`."""
    return examples.filter("label IS NOT NULL AND NOT held_out")

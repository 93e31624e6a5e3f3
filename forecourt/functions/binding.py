"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it in `body`. Inside lambdas, Spark would re-evaluate it on each use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]

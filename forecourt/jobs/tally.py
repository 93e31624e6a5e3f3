"""Collect job metrics for logging during the write, avoiding an extra pass over the data."""

import logging
from collections.abc import Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("forecourt.jobs")


class ObservedMetrics:
    """Named SQL aggregates observed on a DataFrame. Run an action that uses `rows`, then call `figures()`."""

    def __init__(self, df: DataFrame, aggregates: Mapping[str, str]):
        self._aggregates = [
            F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()
        ]
        self._unobserved = df
        self._observation = Observation()
        self.rows = df.observe(self._observation, *self._aggregates)

    def figures(self) -> dict[str, Any]:
        """Return the metric values, blocking until an action on `rows` completes."""
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            metrics = None
        # Adaptive query execution prunes empty branches along with their metrics, so fall back to aggregating directly.
        return metrics or self._unobserved.agg(*self._aggregates).first().asDict()


def report(subject: str, metrics: Mapping[str, Any]) -> None:
    """Log the metrics on one line, also setting `subject` and `figures` on the log record for handlers."""
    line = ", ".join(f"{name}={value}" for name, value in metrics.items())
    log.info(
        "%s: %s", subject, line, extra={"subject": subject, "figures": dict(metrics)}
    )

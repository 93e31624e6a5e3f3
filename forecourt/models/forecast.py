"""Forecast monthly storage capacity from its linear trend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.plans.history import MONTH
from forecourt.plans.registries import Registries
from forecourt.storage.scratch import materialize

SERIES_KEY = ("uf", "grupo_produtos")
MIN_POINTS = 6
MONTHS_AHEAD = 6


def forecast_linear_trend(
    history: DataFrame, months_ahead: int = MONTHS_AHEAD
) -> DataFrame:
    """Extrapolate a least-squares trend per state and product group beyond the latest month, floored at 0.

    Months with no capacity data are excluded from the fit; series with too few observations are dropped.
    """
    totals = materialize(
        history.groupBy(*SERIES_KEY, MONTH).agg(
            F.sum("tancagem_m3").cast("double").alias("m3")
        )
    )
    return (
        totals.withColumn("newest", totals.agg(F.max(MONTH)).scalar())
        .dropna(subset=["uf", "m3"])
        .withColumn("offset", F.months_between(MONTH, "newest"))
        .groupBy(*SERIES_KEY, "newest")
        .agg(
            F.count("*").alias("points"),
            F.regr_slope("m3", "offset").alias("slope"),
            F.regr_intercept("m3", "offset").alias("level"),
        )
        .filter(f"points >= {MIN_POINTS}")
        .withColumn("ahead", F.explode(F.lit(list(range(1, months_ahead + 1)))))
        .selectExpr(
            *SERIES_KEY,
            "add_months(newest, ahead) AS forecast_month",
            "points",
            "greatest(level + slope * ahead, 0D) AS forecast_m3",
        )
    )


def capacity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast storage capacity per state and product group for the next six months."""
    return forecast_linear_trend(Registries(spark, folder)[schema.TANK_HISTORY])

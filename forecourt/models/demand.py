"""Forecast monthly sales per station and fuel.

Log volume is modelled as a per-series level plus trend and seasonal components shared by all stations in a
region for each fuel. The shared components are fitted across series, so short series also get seasonality. The
level is an exponentially weighted mean of the series' own months.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.errors import SettingsError
from forecourt.operators.lookup import broadcast_if_small, lookup
from forecourt.plans.history import month_index
from forecourt.plans.registries import Registries
from forecourt.plans.sales import SERIES_KEY
from forecourt.storage.scratch import materialize

MARKET_KEY = ("regiao", "produto_norm")
SEASON_KEY = (*MARKET_KEY, "month_of_year")

# Half-life of the exponential decay weights used to estimate the level.
HALF_LIFE_MONTHS = 3
# Pseudo-count that shrinks trend and seasonality towards zero, stabilizing estimates for rare fuels.
PRIOR_MONTHS = 0.5
# Exceeds any volume the fact table can store; keeps the forecast finite for a series that ended long ago.
MAX_VOLUME_M3 = 1e11


def _smoothed_weighted_mean(
    value: str, weight: str = "trust", prior: float = 0.0, over: str = ""
) -> Column:
    return F.expr(
        f"sum(({value}) * {weight}) {over} / (sum(IF(isnull({value}), NULL, {weight})) {over} + {prior!r}D)"
    )


def _join_fitted_effect(df: DataFrame, effects: DataFrame) -> DataFrame:
    """Join the last column of `effects`, using its other columns as join keys. Missing effects default to 0."""
    *keys, effect_col = effects.columns
    return lookup(df, effects, keys, nulls_match=True).fillna(0.0, [effect_col])


def _training_months(sales: DataFrame, cutoff: Column) -> DataFrame:
    """Return the months up to `cutoff` with the series median, `log_m3` and an outlier weight (`trust`).

    A month far from the median, such as one reported in litres, gets a weight near zero. A series has one row per
    month, so window partition sizes are bounded by the number of months.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    months = sales.filter(F.col("sales_month") <= cutoff).select(
        *SERIES_KEY,
        "regiao",
        month_index("sales_month").alias("time"),
        F.month("sales_month").alias("month_of_year"),
        F.ln("volume_m3").alias("log_m3"),
        F.sort_array(
            F.collect_list(F.col("volume_m3").cast("double")).over(series_window)
        ).alias("volumes"),
    )
    median = F.expr(
        "(volumes[int((size(volumes) - 1) / 2)] + volumes[int(size(volumes) / 2)]) / 2"
    )
    previous_year = F.max("log_m3").over(
        series_window.orderBy("time").rangeBetween(-12, -12)
    )
    months = months.withColumns(
        {"baseline_m3": median, "yearly": F.col("log_m3") - previous_year}
    ).drop("volumes")
    age = F.max(F.when(F.isnotnull("log_m3"), F.col("time"))).over(
        series_window
    ) - F.col("time")
    return months.withColumns(
        {
            "trust": F.expr("1 / (1 + pow(coalesce(log_m3 - ln(baseline_m3), 0), 6))"),
            "age": age,
        }
    )


def forecast_demand(
    sales: DataFrame, last_month: date | None = None, horizon: int = 6
) -> DataFrame:
    """Return forecast, training median and actual volume per series for the `horizon` months after `last_month`.

    Training uses only the months up to `last_month`, which defaults to the latest. Missing months are unknown and
    zero-sales months count as temporary inactivity, so only a series that never had sales is forecast at 0.
    """
    if horizon < 1:
        raise SettingsError(f"The horizon must be one month or more, not {horizon}.")
    cutoff = F.trunc(
        F.lit(last_month or sales.agg(F.max("sales_month")).first()[0]).cast("date"),
        "month",
    )
    months = materialize(_training_months(sales, cutoff))

    growth = _smoothed_weighted_mean(
        "yearly / 12", "1 / (1 + pow(yearly, 6))", PRIOR_MONTHS
    ).alias("growth")
    growth = broadcast_if_small(materialize(months.groupBy(*MARKET_KEY).agg(growth)))
    months = _join_fitted_effect(months, growth).withColumn(
        "steady", F.expr("log_m3 - growth * time")
    )
    series_mean = _smoothed_weighted_mean(
        "steady", over=f"OVER (PARTITION BY {', '.join(SERIES_KEY)})"
    )
    residuals = months.withColumn("swing", F.col("steady") - series_mean)
    seasonality = residuals.groupBy(*SEASON_KEY).agg(
        _smoothed_weighted_mean("swing", prior=PRIOR_MONTHS).alias("season")
    )
    seasonality = broadcast_if_small(materialize(seasonality))
    level = _smoothed_weighted_mean(
        "steady - season", f"trust * pow(0.5, age / {HALF_LIFE_MONTHS})"
    ).alias("level")
    levels = (
        _join_fitted_effect(months, seasonality)
        .groupBy(*SERIES_KEY, "regiao", "baseline_m3", "growth")
        .agg(level)
    )

    future = levels.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    future = future.withColumn("sales_month", F.add_months(cutoff, "step"))
    future = _join_fitted_effect(
        future.withColumn("month_of_year", F.month("sales_month")), seasonality
    )
    predicted = F.exp(
        F.col("level") + F.col("season") + F.col("growth") * month_index("sales_month")
    )
    return lookup(
        future,
        sales.select(*SERIES_KEY, "sales_month", "volume_m3"),
        [*SERIES_KEY, "sales_month"],
    ).select(
        *SERIES_KEY,
        F.col("sales_month").alias("forecast_month"),
        F.round(F.least(F.zeroifnull(predicted), F.lit(MAX_VOLUME_M3)), 3).alias(
            "forecast_m3"
        ),
        "baseline_m3",
        F.col("volume_m3").cast("double").alias("actual_m3"),
    )


def station_demand_forecast(
    spark: SparkSession, folder: str, last_month: date | None = None, horizon: int = 6
) -> DataFrame:
    """Forecast sales per station and fuel for the months after `last_month`, alongside the reported actuals."""
    return forecast_demand(
        Registries(spark, folder).pin(schema.SALES_FACT)[schema.SALES_FACT],
        last_month,
        horizon,
    )

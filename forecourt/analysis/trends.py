"""Storage capacity over time, from the monthly tank history.

All windows run at monthly grain, so partition size is bounded by the date range regardless of data volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.decimals import total
from forecourt.plans.history import MONTH, month_index, tank_history_window
from forecourt.plans.registries import Registries
from forecourt.schema import TANK_KEY

VOLUME_TYPE = "decimal(24, 2)"
# A change in any of these columns starts a new version of a tank.
TRACKED_COLUMNS = ("segmento", "grupo_produtos", "tancagem_m3")
PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def version_periods(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 tank versions: one row per period of unchanged segment, product group and capacity."""
    tank_window = tank_history_window()
    tracked_values = F.struct(*TRACKED_COLUMNS)
    flagged_history = history.withColumns(
        {
            "starts": ~tracked_values.eqNullSafe(
                F.lag(tracked_values).over(tank_window)
            ),
            "month_no": F.row_number().over(tank_window),
            "all_months": F.count("*").over(
                tank_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    next_start = F.coalesce(
        F.lead("month_no").over(tank_window), F.expr("all_months + 1")
    )
    return flagged_history.filter("starts").select(
        *TANK_KEY,
        F.row_number().over(tank_window).alias("version_no"),
        F.col("data").alias("valid_from"),
        F.lead("data").over(tank_window).alias("valid_to"),
        *TRACKED_COLUMNS,
        (next_start - F.col("month_no")).alias("months_seen"),
    )


def build_company_capacity_series(
    history: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Aggregate capacity by company and calendar month, with month-over-month and year-over-year changes."""
    company_window = Window.partitionBy("cnpj").orderBy(month_index(MONTH))
    change_cols = {
        name: (
            F.col("capacity_m3")
            - F.max("capacity_m3").over(company_window.rangeBetween(-lag, -lag))
        ).cast(VOLUME_TYPE)
        for name, lag in {"month_change_m3": 1, "year_change_m3": 12}.items()
    }
    monthly_capacity = history.groupBy("cnpj", MONTH).agg(
        F.count("*").alias("tanks"),
        total("tancagem_m3").cast(VOLUME_TYPE).alias("capacity_m3"),
    )
    distributor_names = distributors.selectExpr(
        "cnpj", "nome_reduzido_norm AS distribuidora"
    )
    enriched = monthly_capacity.withColumns(change_cols).join(
        distributor_names, "cnpj", "left"
    )
    return enriched.select(
        "cnpj", MONTH, "distribuidora", "tanks", "capacity_m3", *change_cols
    )


def monthly_bridge(history: DataFrame) -> DataFrame:
    """Reconcile each month's opening and closing capacity by added, removed and resized tanks.

    Tanks are aggregated by month and the month they were previously seen. Removals are the previous month's
    total minus what carried over, which avoids a self-join between months.
    """
    tank_window = tank_history_window()
    # At most one row per pair of months, so the unpartitioned windows below are safe.
    month_pair_totals = (
        history.withColumn("m3", F.expr("coalesce(tancagem_m3, 0)"))
        .withColumns(
            {
                "seen_before": F.lag(MONTH).over(tank_window),
                "m3_before": F.lag("m3").over(tank_window),
            }
        )
        .groupBy(MONTH, "seen_before")
        .agg(
            F.count("*").alias("tanks"),
            F.sum("m3").alias("m3"),
            F.sum("m3_before").alias("m3_before"),
            F.expr("count_if(m3 != m3_before) AS resized"),
        )
    )
    month_window = Window.orderBy(month_index(MONTH))
    is_carried_over = "seen_before = previous_month"
    monthly_totals = (
        month_pair_totals.withColumn(
            "previous_month",
            F.max(MONTH).over(month_window.rangeBetween(Window.unboundedPreceding, -1)),
        )
        .groupBy(MONTH, "previous_month")
        .agg(
            total("tanks").alias("tanks"),
            total("m3").alias("m3"),
            total("tanks", is_carried_over).alias("continued_tanks"),
            total("m3", is_carried_over).alias("continued_m3"),
            total("m3_before", is_carried_over).alias("continued_m3_before"),
            total("resized", is_carried_over).alias("resized_tanks"),
        )
        .withColumns(
            {
                "tanks_before": F.lag("tanks").over(month_window),
                "m3_before": F.lag("m3").over(month_window),
            }
        )
    )
    return monthly_totals.dropna(subset=["previous_month"]).selectExpr(
        MONTH,
        "previous_month",
        f"cast(m3_before AS {VOLUME_TYPE}) AS opening_m3",
        "tanks - continued_tanks AS added_tanks",
        f"cast(m3 - continued_m3 AS {VOLUME_TYPE}) AS added_m3",
        "tanks_before - continued_tanks AS removed_tanks",
        f"cast(m3_before - continued_m3_before AS {VOLUME_TYPE}) AS removed_m3",
        "resized_tanks",
        f"cast(continued_m3 - continued_m3_before AS {VOLUME_TYPE}) AS resized_m3",
        f"cast(m3 AS {VOLUME_TYPE}) AS closing_m3",
    )


def estimate_capacity_quantiles(history: DataFrame) -> DataFrame:
    """Count non-null tank capacities per month and segment, and estimate their quantiles with a mergeable sketch."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    approx_quantiles = F.percentile_approx(
        F.col("tancagem_m3").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    return (
        history.groupBy(MONTH, "segmento")
        .agg(F.count("tancagem_m3").alias("tanks"), approx_quantiles.alias("quantiles"))
        .filter("tanks > 0")
        .selectExpr(
            MONTH,
            "segmento",
            "tanks",
            *(f"quantiles[{i}] AS p{p}" for i, p in enumerate(PERCENTILES)),
        )
    )


def tank_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse the tank history into SCD Type 2 versions with exclusive end dates."""
    return version_periods(Registries(spark, folder).history_by_tank())


def capacity_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's monthly installed capacity, with month-over-month and year-over-year changes."""
    registries = Registries(spark, folder)
    return build_company_capacity_series(
        registries[schema.TANK_HISTORY], registries[schema.DIM_DISTRIBUTORS]
    )


def capacity_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly changes in national capacity by added, removed and resized tanks."""
    return monthly_bridge(Registries(spark, folder).history_by_tank())


def approx_tank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate tank capacity quantiles per segment and month."""
    return estimate_capacity_quantiles(Registries(spark, folder)[schema.TANK_HISTORY])

"""Transform raw station sales declarations into sales volume per station, fuel and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.identifiers import region_of
from forecourt.functions.parsing import day_first_date, iso_date, number
from forecourt.functions.text import folded, trimmed
from forecourt.operators.lookup import lookup
from forecourt.operators.spreading import ensure_parallelism
from forecourt.plans import star

SERIES_KEY = ("codigo_isimp", "produto_norm")

_RULES = {
    "codigo_isimp": trimmed.sql("codigo_isimp"),
    "produto_norm": folded.sql("produto"),
    "sales_month": f"trunc({iso_date.sql('data_ref')}, 'month')",
    "volume_m3": f"try_cast({number.sql('volume_m3')} AS decimal(14, 3))",
    "data_declaracao": day_first_date.sql("data_declaracao"),
}
_REJECT_REASON_EXPR = """
    CASE WHEN sales_month IS NULL THEN 'date'
         WHEN coalesce(produto_norm, '') = '' THEN 'product'
         WHEN coalesce(volume_m3, -1) < 0 THEN 'volume'
    END"""


def _clean_sales(raw_df: DataFrame, *extra_exprs: str) -> DataFrame:
    # Wrap the cleaning expressions in a generator so downstream filters do not re-evaluate them.
    columns = ", ".join(f"{rule} AS {name}" for name, rule in _RULES.items())
    return ensure_parallelism(raw_df).selectExpr(
        f"inline_outer(array(struct({columns})))", *extra_exprs
    )


def find_invalid_declarations(raw_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the full raw rows lacking a valid month, fuel, volume or station, with the first failure as `reason`."""
    known_codes = star.station_codes(stations).withColumn("known", F.lit(True))
    joined_df = lookup(
        _clean_sales(raw_df, "struct(*) AS raw"), known_codes, ["codigo_isimp"]
    )
    reason_expr = (
        f"coalesce({_REJECT_REASON_EXPR}, IF(known, NULL, 'station')) AS reason"
    )
    return joined_df.selectExpr("raw.*", reason_expr).filter("reason IS NOT NULL")


def monthly_sales(raw_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the latest declaration per station, fuel and month, breaking ties by smallest volume.

    Corrections replace earlier declarations rather than adding to them. `versions` counts distinct declarations.
    """
    declarations = (
        _clean_sales(raw_df).filter(f"{_REJECT_REASON_EXPR} IS NULL").distinct()
    )
    sort_key = "struct(isnull(data_declaracao), -unix_date(data_declaracao), volume_m3, data_declaracao)"
    latest_df = declarations.groupBy(*SERIES_KEY, "sales_month").agg(
        F.expr(f"min({sort_key})"), F.count("*")
    )
    latest_df = latest_df.toDF(*SERIES_KEY, "sales_month", "best", "versions")
    facts = lookup(
        latest_df, star.deduplicate_station_codes(stations), ["codigo_isimp"], "inner"
    )
    derived_columns = {
        name: F.col("best")[name] for name in ("volume_m3", "data_declaracao")
    } | {"regiao": region_of("uf")}
    return facts.withColumns(derived_columns).select(*schema.SALES_FACT.columns)

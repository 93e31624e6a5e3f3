"""Product reach and market basket analysis of the fuels that stations offer."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.operators.lookup import lookup
from forecourt.operators.stacking import union_all
from forecourt.plans.registries import Registries
from forecourt.storage.lake import Lake
from forecourt.storage.scratch import materialize

MIN_SUPPORT = Fraction(1, 100)
MIN_CONFIDENCE = Fraction(6, 10)
# 2^14 registers per HyperLogLog sketch: a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
REACH_SKETCHES_PATH = "summaries/product_reach"


def _find_frequent_itemsets(
    station_products: DataFrame,
    frequent_products: DataFrame,
    min_count: int,
    basket_count: int,
) -> DataFrame:
    """Return itemsets offered by at least `min_count` stations, as sorted `items` with a `stations` count."""
    if frequent_products.isEmpty():
        return frequent_products.selectExpr(
            "array(product) AS items", "product_stations AS stations"
        )
    # Keep only frequent products to bound basket size, even for a heavily skewed station code.
    baskets = lookup(station_products, frequent_products, ["product"], "semi").groupBy(
        "codigo_isimp"
    )
    baskets = materialize(
        baskets.agg(F.collect_list("product").alias("items")).select("items")
    )
    # FPGrowth's minSupport is a float, so set it slightly low and filter on the exact count afterwards.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets).freqItemsets
    )
    return materialize(
        itemsets.filter(f"freq >= {min_count}").selectExpr(
            "sort_array(items) AS items", "freq AS stations"
        )
    )


def mine_association_rules(
    product_fact: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules between fuels offered at the same station, with support, confidence and lift."""
    station_products = materialize(
        product_fact.selectExpr("codigo_isimp", "produto_norm AS product")
        .dropna()
        .distinct()
    )
    basket_count = station_products.select("codigo_isimp").distinct().count()
    min_count = max(1, math.ceil(min_support * basket_count))
    product_counts = station_products.groupBy("product").agg(
        F.count("*").alias("product_stations")
    )
    product_counts = materialize(
        product_counts.filter(f"product_stations >= {min_count}")
    )

    itemsets = _find_frequent_itemsets(
        station_products, product_counts, min_count, basket_count
    )
    candidates = itemsets.filter("size(items) > 1").withColumn(
        "product", F.explode("items")
    )
    candidates = candidates.withColumn(
        "items", F.array_remove("items", F.col("product"))
    )
    rules = candidates.join(
        itemsets.withColumnRenamed("stations", "antecedent_stations"), "items"
    ).join(product_counts, "product")
    return rules.filter(
        f"stations * {min_confidence.denominator} >= antecedent_stations * {min_confidence.numerator}"
    ).selectExpr(
        "array_join(items, '|') AS antecedent",
        "product AS consequent",
        "stations",
        f"stations / {basket_count} AS support",
        "stations / antecedent_stations AS confidence",
        f"stations / antecedent_stations * {basket_count} / product_stations AS lift",
    )


def build_reach_sketches(products: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of station codes per state and fuel, mergeable without the source rows."""
    station_products = products.dropna(subset=["codigo_isimp", "uf", "produto_norm"])
    # Hash first because sketches ignore the empty string, which must count as a station code.
    sketch = F.hll_sketch_agg(F.xxhash64("codigo_isimp"), HLL_LG_CONFIG_K)
    return station_products.groupBy("uf", "produto_norm").agg(sketch.alias("sketch"))


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations per state and fuel, per state, per fuel and overall. Null marks a rolled-up key."""
    station_count = F.expr(
        "coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0) AS stations"
    )
    grouped = sketches.groupingSets(
        [["uf", "produto_norm"], ["uf"], ["produto_norm"]], "uf", "produto_norm"
    )
    return union_all([grouped.agg(station_count), sketches.agg(station_count)])


def product_mix_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules for fuels offered together, to suggest additional products for a station."""
    return mine_association_rules(Registries(spark, folder)[schema.PRODUCT_FACT])


def approx_product_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per state and fuel, then estimate station counts per fuel from the stored sketches."""
    sketches = build_reach_sketches(Registries(spark, folder)[schema.PRODUCTS])
    return estimate_reach(
        Lake.at(spark, output).write_folder(REACH_SKETCHES_PATH, sketches)
    )

"""Estimate a station's capacity for a product when the sheet has no valid value.

Capacity grows with the product's nozzle count and the size of the station, so the model is a log-log linear
regression. It is fitted by iteratively reweighted least squares using normal equations, down-weighting rows with
large residuals. This makes it robust to mistyped values without trimming outliers.
"""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.models.holdout import DECIMALS, held_out, select_training_rows
from forecourt.operators.lookup import lookup
from forecourt.plans.registries import Registries
from forecourt.storage.scratch import materialize

FEATURES = {
    "nozzles": "coalesce(log_nozzles, 0D)",
    "station_nozzles": "coalesce(station_log_nozzles, 0D)",
    "station_nozzles_alone": "IF(log_nozzles IS NULL, coalesce(station_log_nozzles, 0D), 0D)",
    "station_range": "coalesce(ln(station_rows), 0D)",
    "station_unknown": "isnull(station_log_nozzles)",
    "product": "concat_ws(':', produto_norm, isnull(log_nozzles))",
}
# Feature hashing keeps the model size fixed regardless of product name cardinality.
HASHED_FEATURES = 512
REGULARIZATION = 1e-4
REWEIGHTING_ITERATIONS = 2


def _build_examples(products: DataFrame) -> DataFrame:
    df = products.withColumns(
        {"log_nozzles": F.ln("qtde_bico"), "held_out": held_out("codigo_isimp")}
    )
    station_stats = df.groupBy("codigo_isimp").agg(
        F.avg("log_nozzles").alias("station_log_nozzles"),
        F.count("*").alias("station_rows"),
    )
    return lookup(df, station_stats, ["codigo_isimp"]).selectExpr(
        "linha",
        "IF(tancagem_m3 > 0, tancagem_m3, NULL) AS label",
        "held_out",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def estimated_capacities(products: DataFrame) -> DataFrame:
    """Return each sheet row's valid capacity (`label`), holdout flag and `predicted_m3`.

    Predictions are clipped to the range of the training capacities, and are null if the training set is empty.
    """
    examples = materialize(_build_examples(products))
    min_label, max_label = (
        select_training_rows(examples).agg(F.min("label"), F.max("label")).first()
    )
    if min_label == max_label:
        return examples.select(
            "linha",
            "label",
            "held_out",
            F.lit(min_label).cast("double").alias("predicted_m3"),
        )

    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=list(FEATURES), outputCol="features"
    )
    examples = hasher.transform(examples).withColumn("log_label", F.ln("label"))
    regression = LinearRegression(
        labelCol="log_label",
        regParam=REGULARIZATION,
        solver="normal",
        weightCol="weight",
    )
    training = materialize(
        select_training_rows(examples).select("features", "log_label")
    )
    model = regression.fit(training.withColumn("weight", F.lit(1.0)))
    for _ in range(REWEIGHTING_ITERATIONS):
        weighted = model.transform(training).withColumn(
            "weight", F.expr("1 / (1 + pow(log_label - prediction, 2))")
        )
        model = regression.fit(weighted.drop("prediction"))
    predicted = F.least(
        F.greatest(F.round(F.exp("prediction"), DECIMALS), F.lit(min_label)),
        F.lit(max_label),
    )
    return model.transform(examples).select(
        "linha", "label", "held_out", predicted.alias("predicted_m3")
    )


def station_capacity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the capacity for every row of the product sheet using only products and nozzle counts."""
    return estimated_capacities(Registries(spark, folder)[schema.PRODUCTS])

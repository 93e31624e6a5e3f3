"""Predict each station's risk of failing the fuel quality test using logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.functions.sql_text import quote_all
from forecourt.functions.text import folded
from forecourt.models.holdout import DECIMALS, held_out, select_training_rows
from forecourt.operators.lookup import lookup
from forecourt.plans.registries import Registries
from forecourt.storage.scratch import materialize
from forecourt.vocabulary import UNBRANDED

# Size features are log-transformed so that a mistyped value cannot dominate the fit.
FEATURES = {
    "unbranded": f"brand IN ({quote_all(UNBRANDED)})",
    "no_supplier": f"vinculacao_distribuidor_norm IN ({quote_all(UNBRANDED)})",
    "other_supplier": "brand != vinculacao_distribuidor_norm",
    "licence_year": "year(data_publicacao)",
    "brand_year": "year(data_vinculacao)",
    "range": "ln(products)",
    "capacity": "ln(capacity_m3)",
    "pumps": "ln(nozzles)",
}
REGULARIZATION = 0.01


def _build_examples(stations: DataFrame, product_fact: DataFrame) -> DataFrame:
    equipment = product_fact.groupBy("codigo_isimp").agg(
        F.count("produto").alias("products"),
        F.sum("tancagem_m3").alias("capacity_m3"),
        F.sum("qtde_bico").alias("nozzles"),
    )
    enriched = lookup(stations, equipment, ["codigo_isimp"]).withColumns(
        {
            "brand": folded("bandeira"),
            "status": folded("status_pmqc"),
            "held_out": held_out("codigo_isimp"),
        }
    )
    return enriched.selectExpr(
        "cnpj",
        "CASE status WHEN 'NAO CONFORME' THEN 1 WHEN 'CONFORME' THEN 0 END AS label",
        "held_out",
        *(f"double({expr}) AS {name}" for name, expr in FEATURES.items()),
    )


def predict_failure_risk(stations: DataFrame, product_fact: DataFrame) -> DataFrame:
    """Return each station's test result (`label`, 1 for failed), holdout flag and failure probability (`risk`).

    Missing features are imputed with the training mean. The risk is null unless the training set has both classes.
    """
    examples = materialize(_build_examples(stations, product_fact))
    failure_rate, *means = (
        select_training_rows(examples).agg(*map(F.avg, ["label", *FEATURES])).first()
    )
    if failure_rate in (None, 0, 1):
        return examples.selectExpr("cnpj", "label", "held_out", "double(NULL) AS risk")

    centred = [
        f"coalesce({name} - ({mean or 0.0!r}D), 0D)"
        for name, mean in zip(FEATURES, means)
    ]
    training = select_training_rows(examples).withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(centred)})"))
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(training)
    # Score with a SQL expression: the fitted model object would serialize its training session into every task.
    terms = (
        f"({weight!r}D) * {feature}"
        for weight, feature in zip(model.coefficients.toArray().tolist(), centred)
    )
    log_odds = " + ".join([f"{model.intercept!r}D", *terms])
    return examples.selectExpr(
        "cnpj",
        "label",
        "held_out",
        f"round(1 / (1 + exp(-({log_odds}))), {DECIMALS}) AS risk",
    )


def quality_status_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each station's risk of failing the fuel quality test, to prioritize inspections."""
    registries = Registries(spark, folder)
    return predict_failure_risk(
        registries[schema.DIM_STATIONS], registries[schema.PRODUCT_FACT]
    )

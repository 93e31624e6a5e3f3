"""Predict the product group of tanks that do not report one.

Within a site segment and vessel type, each product group has a typical capacity. The model is a Bayes classifier
with one Student's t-distribution over log capacity per group, so it can be fitted in a single aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.models.holdout import DECIMALS, held_out, select_training_rows
from forecourt.operators.lookup import broadcast_if_small, lookup, salted_lookup
from forecourt.plans.registries import Registries
from forecourt.schema import TANK_KEY
from forecourt.storage.scratch import materialize
from forecourt.vocabulary import NOT_REPORTED

CONTEXT_COLUMNS = ("segmento", "tipo_unidade")
# A context with fewer training tanks falls back to its segment, then to all tanks.
MIN_CONTEXT_TANKS = 5
# Pseudo-count and prior variance for each distribution, which stabilize estimates for rare groups.
PRIOR_TANKS, PRIOR_VARIANCE = 3, 0.5
# Degrees of freedom of the t-distributions; lower values are more robust to mistyped capacities.
DEGREES_OF_FREEDOM = 8


def _fit(training: DataFrame) -> DataFrame:
    """Fit one distribution per product group and context. `depth` is the number of context columns used."""
    sum_of_squares = (
        f"coalesce(count(size) * var_pop(size), 0) + {PRIOR_TANKS * PRIOR_VARIANCE}"
    )
    return training.groupingSets(
        [
            ["label", *CONTEXT_COLUMNS[:depth]]
            for depth in range(len(CONTEXT_COLUMNS) + 1)
        ],
        "label",
        *CONTEXT_COLUMNS,
    ).agg(
        F.expr(f"{len(CONTEXT_COLUMNS)} - bit_count(grouping_id()) AS depth"),
        F.count("*").alias("tanks"),
        F.expr(f"round(avg(size), {DECIMALS}) AS mean"),
        F.expr(
            f"round(({sum_of_squares}) / (count(size) + {PRIOR_TANKS}), {DECIMALS}) AS variance"
        ),
    )


def _with_context_depth(features: DataFrame, distributions: DataFrame) -> DataFrame:
    """Add the `depth` of each row's most specific context that has enough training tanks."""
    contexts = distributions.groupBy("depth", *CONTEXT_COLUMNS).agg(
        F.sum("tanks").alias("tanks")
    )
    features = features.withColumn("depth", F.lit(0))
    for depth in range(1, len(CONTEXT_COLUMNS) + 1):
        eligible = contexts.filter(f"depth = {depth} AND tanks >= {MIN_CONTEXT_TANKS}")
        features = salted_lookup(
            features,
            eligible.selectExpr(*CONTEXT_COLUMNS[:depth], "depth AS finer"),
            CONTEXT_COLUMNS[:depth],
            ["size"],
        )
        features = features.withColumn("depth", F.coalesce("finer", "depth")).drop(
            "finer"
        )
    return features


def _predict_groups(features: DataFrame, distributions: DataFrame) -> DataFrame:
    """Return the most likely group fitted for each distinct context and size, with its posterior probability."""
    context_exprs = (
        f"IF(depth > {i}, {name}, NULL) AS {name}"
        for i, name in enumerate(CONTEXT_COLUMNS)
    )
    queries = _with_context_depth(features, distributions).selectExpr(
        f"struct({', '.join(CONTEXT_COLUMNS)}) AS own", "size", "depth", *context_exprs
    )
    candidates = salted_lookup(
        queries,
        distributions,
        ["depth", *CONTEXT_COLUMNS],
        ["size"],
        "inner",
        nulls_match=True,
    )
    # If the size or the fitted mean is null, a group's score is just its tank count (the class prior).
    likelihood = f"pow(1 + pow(size - mean, 2) / variance / {DEGREES_OF_FREEDOM}, -{(DEGREES_OF_FREEDOM + 1) / 2}) / sqrt(variance)"
    return (
        candidates.withColumn("odds", F.expr(f"tanks * coalesce({likelihood}, 1)"))
        .groupBy("own", "size")
        .agg(
            F.expr("max(struct(odds, label)).label AS predicted"),
            F.expr("max(odds) / sum(odds) AS confidence"),
        )
        .selectExpr(
            "own.*", "size", "predicted", f"round(confidence, {DECIMALS}) AS confidence"
        )
    )


def predicted_groups(tanks: DataFrame) -> DataFrame:
    """Return each tank's reported group (`label`), holdout flag, `predicted` group and `confidence`."""
    examples = materialize(
        tanks.select(
            *TANK_KEY,
            *CONTEXT_COLUMNS,
            F.nullif("grupo_produtos", F.lit(NOT_REPORTED)).alias("label"),
            held_out("cod_instalacao").alias("held_out"),
            F.expr("ln(tancagem_m3) AS size"),
        )
    )
    feature_cols = [*CONTEXT_COLUMNS, "size"]
    predictions = materialize(
        _predict_groups(
            examples.select(feature_cols).distinct(),
            materialize(_fit(select_training_rows(examples))),
        )
    )
    return lookup(
        examples, broadcast_if_small(predictions), feature_cols, nulls_match=True
    ).drop(*feature_cols)


def product_group_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each tank's product group from its site segment, vessel type and capacity."""
    return predicted_groups(Registries(spark, folder)[schema.TANK_FACT])

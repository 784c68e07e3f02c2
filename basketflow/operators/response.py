"""How a discount changes a customer's chance to buy."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators import bandit


def offered_outcomes(feedback: DataFrame) -> DataFrame:
    """Valid outcomes with one of the discount tiers, each once, with their context x1..x5."""
    contexts = bandit.context_columns(*(F.col(c) for c in bandit.CONTEXT_FEATURES))
    return bandit.valid_outcomes(feedback).where(F.col("given_discount").isin(*bandit.TIERS)).select(
        "feedback_id", "CustomerID", "given_discount", "purchased", "event_time", *contexts
    )


def response_inputs(discount: Column) -> Column:
    """The context and a mark for each tier but the first, so that every tier has a level of its own."""
    marks = [(discount == tier).cast("double") for tier in bandit.TIERS[1:]]
    return array_to_vector(F.array(*bandit.X, *marks))


def fit_response(outcomes: DataFrame) -> LogisticRegressionModel:
    rows = outcomes.select(response_inputs(F.col("given_discount")).alias("features"), F.col("purchased").cast("double").alias("label"))
    return LogisticRegression(regParam=1e-4).fit(rows)


def predict_response(model: LogisticRegressionModel | None, outcomes: DataFrame) -> DataFrame:
    """Add ``probability_<tier>``, the chance of a purchase had that discount been given; null without a model."""
    for tier in bandit.TIERS:
        name = f"probability_{tier}"
        if model is None:
            outcomes = outcomes.withColumn(name, F.lit(None).cast("double"))
            continue
        asked = model.copy().setFeaturesCol("_inputs").setProbabilityCol("_chance").setRawPredictionCol("").setPredictionCol("")
        scored = asked.transform(outcomes.withColumn("_inputs", response_inputs(F.lit(tier))))
        outcomes = scored.withColumn(name, vector_to_array("_chance")[1]).drop("_inputs", "_chance")
    return outcomes

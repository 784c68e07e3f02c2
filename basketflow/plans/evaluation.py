"""Jobs that test the models on later data: inactivity forecast, recommendations and discount policies."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import bandit, classifier, evaluation, quality, recommend, response
from basketflow.plans import discounts, recommendations
from basketflow.session import scratch_path
from basketflow.sources import sinks, tables

# The forecast learns from customers active at the first time and is tested on those active at the second.
LEARN_AT, FORECAST_AT = dt.datetime(2025, 6, 1), dt.datetime(2025, 9, 1)
# Lines before this time train the recommender that later lines test.
TRAIN_UNTIL = dt.datetime(2025, 6, 1)
# Outcomes before this instant teach how discounts work.
RESPONSE_UNTIL = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def forecast_inactivity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Chance of each customer active at FORECAST_AT to buy nothing for 60 days, beside what happened.

    The classifier is saved under ``out/classifier``, its accuracy, precision, recall and F1 beside the majority-class rate under
    ``out/metrics``.
    """
    folder, lines = out or scratch_path(spark, "inactivity"), tables.invoice_lines(spark, root)
    known, asked = (
        sinks.materialize(spark, evaluation.with_inactivity(evaluation.active_customers(lines, at), lines, at), os.path.join(folder, name))
        for at, name in ((LEARN_AT, "learn"), (FORECAST_AT, "forecast"))
    )
    model = classifier.fit(known.withColumnRenamed("went_inactive", "Target"))
    classifier.save(model, os.path.join(folder, "classifier"))
    scored = classifier.score(model, asked)
    metrics = classifier.holdout_metrics(spark, scored.withColumnRenamed("went_inactive", "Target"))
    sinks.write_parquet(metrics, os.path.join(folder, "metrics"))
    return scored.select("CustomerID", "went_inactive", F.col("abandonment_probability").alias("probability"))


def evaluate_recommender(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How often customers later buy what the SVD recommends to them, compared with the popular list.

    Everything that recommends is fitted on lines before TRAIN_UNTIL.
    """
    clean = quality.clean_transactions(tables.invoice_lines(spark, root)).where(F.col("InvoiceDate").isNotNull())
    early = F.col("InvoiceDate") < F.lit(TRAIN_UNTIL).cast("timestamp_ntz")
    return compare_recommendations(spark, clean.where(early), clean.where(~early), out or scratch_path(spark, "recommender_test"))


def compare_recommendations(spark: SparkSession, train: DataFrame, test: DataFrame, folder: str, n: int = recommend.TOP_N) -> DataFrame:
    """Hit rate and precision of personal and popular recommendations from ``train`` for the customers who are in ``test`` too."""
    bought = sinks.materialize(spark, test.select("CustomerID", "StockCode").distinct(), os.path.join(folder, "bought"))
    tested = train.select("CustomerID").distinct().join(bought, "CustomerID", "left_semi")
    tested = sinks.materialize(spark, tested, os.path.join(folder, "customers"))
    customers = tested.count()
    personal = spark.createDataFrame([], "CustomerID string, StockCode string")
    if customers:
        model = recommendations.fit_factors(spark, train, os.path.join(folder, "factors"))
        users = model.table("user_factors").join(tested, "CustomerID", "left_semi")
        personal = recommend.top_n_scores(spark, users, model.table("item_factors"), n).select("CustomerID", "StockCode")
    order = [F.desc("line_count"), F.asc("StockCode")]
    popular = train.groupBy("StockCode").agg(F.count("*").alias("line_count")).orderBy(*order).limit(n).select("StockCode")
    # The popular list has n rows, so the broadcast has a fixed size.
    lists = {recommend.TYPE_PERSONAL: personal, recommend.TYPE_POPULAR: tested.crossJoin(F.broadcast(popular))}
    first, second = (
        evaluation.recommendation_hits(recommended, bought).select(F.lit(name).alias("recommendation_type"), F.lit(customers).cast("bigint").alias("customers"), "hit_rate", "precision")
        for name, recommended in lists.items()
    )
    return first.unionByName(second)


def evaluate_discount_policy(spark: SparkSession, root: str) -> DataFrame:
    """Which discount policy sells more on recorded outcomes, and at what mean discount."""
    return evaluation.discount_policies(tables.discount_feedback(spark, root))


def predict_discount_response(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each later outcome with the forecast chances of a purchase at 0, 5 and 10 percent off.

    The model learns from outcomes before RESPONSE_UNTIL and is saved under ``out/response``.
    """
    outcomes = response.offered_outcomes(tables.discount_feedback(spark, root))
    earlier = F.col("event_time") < F.lit(RESPONSE_UNTIL)
    known = outcomes.where(earlier)
    model = None if known.isEmpty() else response.fit_response(known)
    if model:
        model.save(os.path.join(out or scratch_path(spark, "discount_response"), "response"))
    chances = [f"probability_{tier}" for tier in bandit.TIERS]
    return response.predict_response(model, outcomes.where(~earlier)).select("feedback_id", "CustomerID", "given_discount", "purchased", *chances)


# ---------------------------------------------------------------- SQL statements
EVALUATE_DISCOUNT_POLICY_SQL = f"""
WITH replay AS ({discounts.BANDIT_DECISION_REPLAY_SQL}),
sold AS (SELECT DISTINCT feedback_id, purchased FROM discount_feedback),
policies AS (SELECT unnest(['bandit', 'as_given', {', '.join(f"'always_{tier}'" for tier in bandit.TIERS)}]) AS policy),
matched AS (
  SELECT policy, purchased, given_discount
  FROM policies, replay JOIN sold USING (feedback_id)
  WHERE given_discount = CASE policy WHEN 'bandit' THEN recommended_discount WHEN 'as_given' THEN given_discount
                                     ELSE CAST(replace(replace(replace(policy, 'always_', ''), 'bandit', '-1'), 'as_given', '-1') AS INTEGER) END
)
SELECT policy, count(purchased) AS matched, count(*) FILTER (purchased = 1) AS purchases,
       count(*) FILTER (purchased = 1) / nullif(count(purchased), 0) AS purchase_rate, avg(given_discount) AS mean_discount
FROM policies LEFT JOIN matched USING (policy) GROUP BY policy
"""

"""Forecasts, recommendations and discount policies judged on later data."""

import pandas as pd
from pyspark.sql import functions as F

from basketflow.operators import evaluation
from basketflow.plans import evaluation as jobs
from basketflow.plans import recommendations
from basketflow.sources import tables
from tests.compare import assert_same


def lines_folder(spark, path, lines):
    lines.write.parquet(str(path / "invoice_lines.parquet"))
    return str(path)


def area_under_roc(truth: pd.Series, score: pd.Series) -> float:
    ranks, positive = score.rank(), truth == 1
    return (ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())


def test_recommender_is_fitted_on_training_lines_only(spark, sf0001, tmp_path):
    clean = recommendations.clean_lines(spark, sf0001).where("InvoiceDate is not null")
    early = F.col("InvoiceDate") < F.lit(jobs.TRAIN_UNTIL).cast("timestamp_ntz")
    got = {r.recommendation_type: r for r in jobs.evaluate_recommender(spark, sf0001, str(tmp_path / "a")).collect()}
    train, test = clean.where(early).toPandas(), clean.where(~early).toPandas()
    customers, bought = set(train.CustomerID) & set(test.CustomerID), set(zip(test.CustomerID, test.StockCode))
    counts = train.StockCode.value_counts()
    popular = sorted(counts.index, key=lambda c: (-counts[c], c))[:5]
    hits = [[(c, p) in bought for p in popular] for c in customers]
    assert got["popular"].customers == got["personalized"].customers == len(customers) > 10
    assert abs(got["popular"].hit_rate - sum(map(any, hits)) / len(hits)) < 1e-12
    assert abs(got["popular"].precision - sum(map(sum, hits)) / (5 * len(hits))) < 1e-12
    seen = spark.read.parquet(str(tmp_path / "a" / "factors" / "matrix"))
    assert seen.agg(F.sum("line_count")).first()[0] == len(train)


def test_recommender_without_test_customers(spark, sf0001, tmp_path):
    clean = recommendations.clean_lines(spark, sf0001)
    got = jobs.compare_recommendations(spark, clean, clean.where("false"), str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [("personalized", 0, None, None), ("popular", 0, None, None)]


def test_hits_count_each_product_once(spark):
    recommended = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "a"), ("2", "c"), ("3", "a"), ("3", "b")], "CustomerID string, StockCode string")
    bought = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), ("2", "b"), ("3", "b"), ("4", "a")], "CustomerID string, StockCode string")
    row = evaluation.recommendation_hits(recommended, bought).first()
    assert abs(row.hit_rate - 2 / 3) < 1e-12 and row.precision == 0.5


def test_discount_policies_equal_sql(spark, sf0001):
    assert_same(jobs.evaluate_discount_policy(spark, sf0001), sf0001, jobs.EVALUATE_DISCOUNT_POLICY_SQL)


def test_every_policy_has_a_row(spark, sf0001):
    feedback = tables.discount_feedback(spark, sf0001)
    rows = {r.policy: r for r in evaluation.discount_policies(feedback.where("false")).collect()}
    assert set(rows) == {"bandit", "as_given", "always_0", "always_5", "always_10"}
    assert all((r.matched, r.purchases, r.purchase_rate, r.mean_discount) == (0, 0, None, None) for r in rows.values())
    some = feedback.where("given_discount = 5")
    rows = {r.policy: r for r in evaluation.discount_policies(some.unionByName(some)).collect()}
    assert rows["as_given"][1:] == rows["always_5"][1:] and rows["always_5"].mean_discount == 5 and rows["always_0"].matched == 0

"""Priced offers, the training split, risk segments and the lookup of one customer."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketflow.operators import features
from basketflow.plans import customers


def test_split_is_near_a_fifth(spark):
    ids = spark.range(10_000).select(F.col("id").cast("string").alias("CustomerID"))
    tested = features.split_training_set(ids).where("split = 'test'").count()
    assert abs(tested - 2000) <= 3 * (0.16 * 10_000) ** 0.5 + 1


@pytest.mark.parametrize("form", [str, float, lambda i: f" {i}.0 "], ids=["text", "number", "blanks"])
def test_lookup_gives_the_customers_row(spark, sf0001, form):
    want = customers.user_features(spark, sf0001).orderBy("CustomerID").first()
    assert customers.customer_feature_lookup(spark, sf0001, form(want.CustomerID)).collect() == [want]


@pytest.mark.parametrize("unknown", [None, float("nan"), "nobody"])
def test_lookup_of_unknown_customers_is_empty(spark, sf0001, unknown):
    assert customers.customer_feature_lookup(spark, sf0001, unknown).count() == 0

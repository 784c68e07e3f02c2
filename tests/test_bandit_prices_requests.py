"""Bandit scores and tiers, decimal prices and request validation on built rows."""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.operators import bandit

X = [0.15, 0.49, 0.1, math.log(8), 0.2]


def _state(spark, outcomes):
    rows = [
        (i, "12347", 15.0, 24.5, 0.1, 7.0, 0.2, 5, p, None) for i, p in enumerate(outcomes)
    ]
    schema = (
        "feedback_id bigint, CustomerID string, TotalPurchases double, AvgBasketSize double, "
        "CancellationRate double, LastPurchaseDays double, AbandonmentRate double, "
        "given_discount int, purchased int, event_time timestamp"
    )
    return bandit.update_bandit(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize(
    "outcomes,ucb,tier",
    [
        ([], 2.153294, 10),
        ([1], 1.729558, 10),
        ([0], 0.906968, 10),
        ([0, 0], 0.671811, 5),
        ([0] * 10, 0.312872, 5),
        ([0] * 11, 0.298598, 0),
    ],
)
def test_ucb_tiers(spark, outcomes, ucb, tier):
    ctx = spark.createDataFrame([("12347", *X)], "CustomerID string, x1 double, x2 double, x3 double, x4 double, x5 double")
    scored = bandit.ucb_with_state(ctx, _state(spark, outcomes)).withColumn("tier", bandit.discount_tier(F.col("ucb")))
    row = scored.first()
    assert row.ucb == pytest.approx(ucb, abs=1e-6)
    assert row.tier == tier


def test_ucb_matches_numpy(spark):
    rng = np.random.default_rng(7)
    xs = rng.random((6, 5))
    purchased = [1, 0, 1, 1, 0, 0]
    a = np.eye(5) + sum(np.outer(x, x) for x in xs)
    b = sum(p * x for p, x in zip(purchased, xs))
    x = rng.random(5)
    inv = np.linalg.inv(a)
    want = inv @ b @ x + math.sqrt(x @ inv @ x)
    state = spark.createDataFrame([("u", 6, a.flatten().tolist(), b.tolist())], "CustomerID string, n bigint, A array<double>, b array<double>")
    ctx = spark.createDataFrame([("u", *map(float, x))], "CustomerID string, x1 double, x2 double, x3 double, x4 double, x5 double")
    assert bandit.ucb_with_state(ctx, state).first().ucb == pytest.approx(want, rel=1e-9)


def test_state_merge_law(spark):
    rows = [(i, f"c{i % 3}", float(i), 10.0 + i, 0.1, float(i % 5), 0.3, 5, i % 2, None) for i in range(30)]
    schema = (
        "feedback_id bigint, CustomerID string, TotalPurchases double, AvgBasketSize double, "
        "CancellationRate double, LastPurchaseDays double, AbandonmentRate double, "
        "given_discount int, purchased int, event_time timestamp"
    )
    df = spark.createDataFrame(rows, schema)
    whole = {r.CustomerID: r for r in bandit.update_bandit(df).collect()}
    s1, ap1 = bandit.merge_state(spark.createDataFrame([], "CustomerID string, n bigint, A array<double>, b array<double>"),
                                 bandit.empty_applied(spark), df.where("feedback_id < 12"))
    s2, ap2 = bandit.merge_state(s1, ap1, df.where("feedback_id >= 8"))  # overlap is applied once
    merged = {r.CustomerID: r for r in s2.collect()}
    assert set(merged) == set(whole)
    for c in whole:
        assert merged[c].n == whole[c].n
        assert merged[c].A == pytest.approx(whole[c].A)
        assert merged[c].b == pytest.approx(whole[c].b)


FEATS = '"TotalPurchases": 15, "AvgBasketSize": 24.5, "CancellationRate": 0.1, "AbandonmentRate": 0.2'

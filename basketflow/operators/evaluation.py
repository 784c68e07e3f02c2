"""How good forecasts, recommendations and discount choices are, judged on what customers did later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators import bandit, features
from basketflow.operators.quality import is_cancelled, is_valid_purchase
from basketflow.operators.sessions import customer_lines


def _time(when: dt.datetime) -> Column:
    return F.lit(when).cast("timestamp_ntz")


# ------------------------------------------------------------------ inactivity
def active_customers(lines: DataFrame, cutoff: dt.datetime, days: int = 60) -> DataFrame:
    """Features at ``cutoff`` of customers with a valid purchase in the ``days`` before it.

    Only lines before the cutoff are read, so nothing that happens later can change a feature.
    """
    before = customer_lines(lines).where(F.col("InvoiceDate") < _time(cutoff))
    active = before.where(is_valid_purchase() & (F.col("InvoiceDate") >= _time(cutoff - dt.timedelta(days=days)))).select("CustomerID").distinct()
    # None of the features needed depends on sessions, so the lines are not labelled first.
    flagged = before.join(active, "CustomerID", "left_semi").withColumns({"IsCancelled": is_cancelled(), "Abandoned": F.lit(False)})
    return features.user_features(flagged, cutoff).select("CustomerID", *features.MODEL_FEATURES)


def with_inactivity(customers: DataFrame, lines: DataFrame, cutoff: dt.datetime, days: int = 60) -> DataFrame:
    """Add ``went_inactive``: 1 without a valid purchase from ``cutoff`` on for ``days`` days, else 0."""
    window = (F.col("InvoiceDate") >= _time(cutoff)) & (F.col("InvoiceDate") < _time(cutoff + dt.timedelta(days=days)))
    back = customer_lines(lines).where(is_valid_purchase() & window).select("CustomerID", F.lit(0).alias("_back")).distinct()
    return customers.join(back, "CustomerID", "left").withColumn("went_inactive", F.coalesce("_back", F.lit(1))).drop("_back")


# ------------------------------------------------------------------ recommendations
def recommendation_hits(recommended: DataFrame, bought: DataFrame) -> DataFrame:
    """``hit_rate`` and ``precision`` of lists of products against what their customers bought later.

    ``recommended`` has CustomerID and StockCode; ``bought`` may repeat rows. Both are null without a recommendation.
    """
    later = bought.select("CustomerID", "StockCode").distinct().withColumn("_hit", F.lit(1))
    lists = recommended.join(later, ["CustomerID", "StockCode"], "left").groupBy("CustomerID").agg(
        F.count("*").alias("products"), F.count("_hit").alias("hits")
    )
    return lists.agg(
        F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"), (F.sum("hits") / F.sum("products")).alias("precision")
    )


# ------------------------------------------------------------------ discounts
FIXED_POLICIES = {f"always_{tier}": tier for tier in bandit.TIERS}


def discount_policies(feedback: DataFrame) -> DataFrame:
    """Sales of the outcomes in which each policy would have given the discount that was given.

    'bandit' chooses from a customer's earlier outcomes, 'always_n' gives n percent, 'as_given' repeats what was
    done. One row for each policy, whatever the input; rates are null if nothing matches.
    """
    given = bandit.decision_replay(feedback, kept=("purchased",)).where(F.col("given_discount").isNotNull())
    chosen = {"bandit": F.col("recommended_discount"), "as_given": F.col("given_discount"), **{name: F.lit(tier) for name, tier in FIXED_POLICIES.items()}}
    sums = []
    for name, choice in chosen.items():
        match = F.col("given_discount") == choice
        sums += [F.count_if(match).alias(f"{name}_n"), F.count_if(match & (F.col("purchased") == 1)).alias(f"{name}_p"), F.sum(F.when(match, F.col("given_discount"))).alias(f"{name}_d")]
    rows = ", ".join(f"struct('{name}' as policy, {name}_n as matched, {name}_p as purchases, {name}_d as total)" for name in chosen)
    each = given.agg(*sums).selectExpr(f"inline(array({rows}))")
    share = lambda column: F.when(F.col("matched") > 0, F.col(column) / F.col("matched"))
    return each.select("policy", "matched", "purchases", share("purchases").alias("purchase_rate"), share("total").alias("mean_discount"))

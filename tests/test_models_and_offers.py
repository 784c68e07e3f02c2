"""Whole jobs that fit, publish, score and answer requests, on the smallest tables."""

import json
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketflow.operators import bandit, features
from basketflow.plans import customers, lines, recommendations, storage
from basketflow.sources import registry, tables


@pytest.fixture(scope="module")
def registry_root(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("registry"))
    counts = {r.artefact: r.rows for r in storage.train_all_models(spark, sf0001, root).collect()}
    matrix = recommendations.interaction_matrix(spark, sf0001)
    assert counts == {
        "user_factors": matrix.select("CustomerID").distinct().count(), "item_factors": matrix.select("StockCode").distinct().count(),
        "popular_items": 5, "bandit_state": bandit.update_bandit(tables.discount_feedback(spark, sf0001)).count(),
    }
    return root


def test_requests_are_routed_and_get_five_products(spark, sf0001):
    known = {r.CustomerID for r in recommendations.interaction_matrix(spark, sf0001).select("CustomerID").collect()}
    routes = {r.request_id: r for r in recommendations.recommendation_route(spark, sf0001).collect()}
    assert len(routes) == tables.offer_requests(spark, sf0001).count()
    assert all(r.route == ("personalized" if r.user_id in known else "popular") for r in routes.values())
    got = {}
    for r in recommendations.recommend_for_requests(spark, sf0001).collect():
        got.setdefault(r.request_id, {})[r.rank] = r
    popular = [r.StockCode for r in recommendations.popular_products(spark, sf0001).orderBy("rank").collect()]
    assert set(got) == set(routes)
    for i, ranks in got.items():
        assert set(ranks) == {1, 2, 3, 4, 5} and {r.recommendation_type for r in ranks.values()} == {routes[i].route}
        if routes[i].route == "popular":
            assert [ranks[k].StockCode for k in range(1, 6)] == popular and all(r.score == 0 for r in ranks.values())


def test_preparation_counts_what_it_writes(spark, sf0001, tmp_path):
    got = {r.output: r.rows for r in storage.prepare_features(spark, sf0001, str(tmp_path)).collect()}
    unified = lines.ingest_extracts(spark, sf0001).where("CustomerID is not null and InvoiceDate is not null")
    people, codes = (unified.select(c).distinct().count() for c in ("CustomerID", "StockCode"))
    assert got == {"labelled_lines": unified.count(), "user_features": people, "training_set": people, "product_embeddings": codes}
    header = next((tmp_path / "training_set").glob("*.csv")).read_text().splitlines()[0]
    assert header == "CustomerID,TotalPurchases,AvgBasketSize,CancellationRate,LastPurchaseDays,TotalSpent,Target"


def test_required_columns_and_problem_rows(spark, sf0001):
    presence = lines.check_required_columns(spark, sf0001).collect()
    assert len(presence) == 16 and all(r.present and r.missing_count == 0 for r in presence)
    shown = lines.problem_rows(spark, sf0001)
    problems = tables.invoice_lines(spark, sf0001).where("CustomerID is null or StockCode is null or Quantity <= 0")
    assert shown.count() == 5 and shown.exceptAll(problems).isEmpty()


def test_approximate_statistics_stay_within_their_errors(spark, sf0001):
    days = np.sort([r[0] for r in customers.user_features(spark, sf0001).select("LastPurchaseDays").collect()])
    values = {r["quantile"]: r["value"] for r in customers.approx_last_purchase_quantiles(spark, sf0001).collect()}
    assert set(values) == {0.1, 0.25, 0.5, 0.75, 0.9, 0.99}
    for q, value in values.items():
        first, last = np.searchsorted(days, value) + 1, np.searchsorted(days, value, "right")
        assert first <= last and first - 0.01 * len(days) - 1 <= q * len(days) <= last + 0.01 * len(days) + 1
    table = tables.invoice_lines(spark, sf0001)
    exact = {r[0]: r[1] for r in table.where("CustomerID is not null").groupBy("CustomerID").agg(F.count_distinct("InvoiceNo")).collect()}
    about = {r[0]: r[1] for r in customers.approx_distinct_invoices(spark, sf0001).collect()}
    assert set(about) == set(exact) and all(abs(about[c] - n) <= 0.15 * n + 2 for c, n in exact.items())
    assert np.mean([abs(about[c] - n) <= 0.05 * n + 2 for c, n in exact.items()]) >= 0.99
    counts = {r[0]: r[1] for r in recommendations.clean_lines(spark, sf0001).groupBy("StockCode").count().collect()}
    total, found = sum(counts.values()), {r[0]: r[1] for r in customers.heavy_hitter_products(spark, sf0001).collect()}
    assert {c for c, n in counts.items() if n >= total / 100} <= set(found)
    assert all(counts[c] >= total / 200 and abs(counts[c] - n) <= total / 1000 for c, n in found.items())

"""Work that stays bounded in a task, or that is done once, however large the tables are."""

import datetime as dt
import threading
from decimal import Decimal

import numpy as np
import pytest

from basketflow.operators import baskets, features
from basketflow.sources import ingest, tables


def some_lines(spark, n):
    time = dt.datetime(2024, 1, 2)
    rows = [(f"{i // 4}", f"{10000 + i % 7}", None, 1, time + dt.timedelta(hours=i // 4), Decimal("1.25"), f"{i // 4 % 3}", "France") for i in range(n)]
    return spark.createDataFrame(rows, tables.INVOICE_LINES_SCHEMA)


def test_visits_sum_up_lines_and_may_come_in_batches(spark):
    lines = some_lines(spark, 60)
    first, second = lines.where("StockCode < '10003'"), lines.where("StockCode >= '10003'")
    assert features.visits(lines).count() == 15
    parts = features.visits(first).unionAll(features.visits(second))
    assert sorted(features.state_from_visits(parts).collect()) == sorted(features.customer_state(lines).collect())


def test_equal_lines_meet_in_one_shuffle(spark):
    lines = ingest.canonical_lines(some_lines(spark, 20), "a").unionAll(ingest.canonical_lines(some_lines(spark, 12), "b"))
    merged = ingest.merge_extracts(lines)
    assert merged.count() == 20
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_more_items_are_paired_by_more_tasks(spark, monkeypatch):
    items = baskets.basket_items(some_lines(spark, 60))
    expected = sorted(baskets.pair_counts(items).collect())
    monkeypatch.setattr(baskets, "TASK_ITEMS", 2)
    pairs = baskets.pair_counts(items)
    assert sorted(pairs.collect()) == expected
    assert ", 38)" in pairs._jdf.queryExecution().executedPlan().toString()

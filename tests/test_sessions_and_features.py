"""Session boundaries, labels and features on hand-built invoice lines."""

import datetime as dt
from decimal import Decimal

import pytest

from basketflow.operators import abandonment, features, sessions
from basketflow.sources.tables import INVOICE_LINES_SCHEMA

T = dt.datetime

# Made-up invoice lines that sit on the session, inactivity and label boundaries.
GOLDEN = [
    ("1001", "85123A", "HEART HOLDER", 6, T(2011, 12, 9, 10, 0, 0), "2.50", "12347", "UK"),
    ("1002", "71053", "METAL LANTERN", 150, T(2011, 12, 9, 10, 15, 0), "1.00", "12347", "UK"),
    ("C1003", "71053", "METAL LANTERN", -2, T(2011, 12, 9, 10, 20, 0), "1.00", "12347", "UK"),
    ("1004", "84029E", "WOOL BOTTLE", 1, T(2011, 12, 9, 10, 35, 1), "4.00", "12347", "UK"),
    ("1005", "85123A", "HEART HOLDER", 2, T(2011, 10, 9, 12, 0, 0), "2.50", "12346", "UK"),
    ("1005", "71053", "METAL LANTERN", 3, T(2011, 10, 9, 12, 0, 0), "1.00", "12346", "UK"),
    ("1006", "85123A", "HEART HOLDER", 1, T(2011, 10, 9, 12, 0, 1), "2.50", "12348", "FR"),
    ("1006", "POST", "POSTAGE", 1, T(2011, 10, 9, 12, 0, 1), "18.00", "12348", "FR"),
    ("C1007", "84406B", None, -1, T(2011, 12, 9, 12, 0, 0), "3.00", "12349", "UK"),
    ("1008", "85123A", "HEART HOLDER", 4, T(2011, 12, 31, 0, 0, 0), "2.50", None, "UK"),
    ("1009", "85123A", "HEART HOLDER", 1, T(2011, 12, 1, 9, 0, 0), "2.50", "18282", "UK"),
    ("1009", "71053", "METAL LANTERN", 1, T(2011, 12, 1, 9, 0, 0), "1.00", "18282", "UK"),
    ("1010", "84029E", "WOOL BOTTLE", 1, T(2011, 12, 2, 9, 0, 0), "4.00", "18282", "UK"),
    ("1010", "84029E", "WOOL BOTTLE", 2, T(2011, 12, 2, 9, 0, 0), "4.00", "18282", "UK"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [r[:5] + (Decimal(r[5]),) + r[6:] for r in GOLDEN]
    return spark.createDataFrame(rows, INVOICE_LINES_SCHEMA).repartition(3)


def test_sessions_and_labels(golden):
    got = {
        (r.InvoiceNo, r.StockCode, r.Quantity): (r.SessionID, r.Abandoned)
        for r in abandonment.detect_abandonment(golden).collect()
    }
    assert len(got) == 13  # the line without a customer is dropped
    assert got[("1001", "85123A", 6)] == (1, False)  # exactly 15 minutes stays in
    assert got[("1002", "71053", 150)] == (1, False)
    assert got[("C1003", "71053", -2)] == (1, False)  # cancelled inside a completed session
    assert got[("1004", "84029E", 1)] == (2, True)  # 15 min 1 s starts a session
    assert got[("1005", "85123A", 2)] == (1, True)  # exactly 61 days is inactive
    assert got[("1006", "POST", 1)] == (1, False)  # one second less is active
    assert got[("C1007", "84406B", -1)] == (1, True)  # cancel-only customer
    assert got[("1009", "71053", 1)] == (1, False)  # tied times
    assert got[("1010", "84029E", 2)] == (2, True)  # two lines of one product


def test_features(golden):
    labelled = abandonment.detect_abandonment(golden)
    feats = {r.CustomerID: r for r in features.user_features(labelled, as_of=T(2011, 12, 10, 12, 0, 0)).collect()}
    expected = {
        "12346": (1, 2.5, 0.0, 62, Decimal("8.00"), 1.0),
        "12347": (4, 26.75, 0.25, 1, Decimal("167.00"), 0.25),
        "12348": (1, 1.0, 0.0, 61, Decimal("20.50"), 0.0),
        "12349": (1, 0.0, 1.0, 1, Decimal("-3.00"), 1.0),
        "18282": (2, 1.25, 0.0, 8, Decimal("15.50"), 0.5),
    }
    assert set(feats) == set(expected)
    for cust, want in expected.items():
        r = feats[cust]
        got = (r.TotalPurchases, r.AvgBasketSize, r.CancellationRate, r.LastPurchaseDays, r.TotalSpent, r.AbandonmentRate)
        assert got == pytest.approx(want), cust
    targets = {r.CustomerID: r.Target for r in features.training_set(features.user_features(labelled)).collect()}
    assert targets == {"12346": 1, "12347": 0, "12348": 0, "12349": 1, "18282": 0}


def test_event_gaps_ties(golden):
    gaps = sessions.event_gaps(golden).where("CustomerID = '18282'").collect()
    by_time = {}
    for r in gaps:
        by_time.setdefault(r.InvoiceDate, []).append(r.TimeDiff)
    first, second = sorted(by_time)
    assert sorted(by_time[first], key=lambda v: (v is not None, v)) == [None, 0.0]
    assert sorted(by_time[second]) == [0.0, 1440.0]


def test_session_ids_survive_repartitioning(spark, golden):
    a = sorted(tuple(r) for r in sessions.session_times(golden).collect())
    b = sorted(tuple(r) for r in sessions.session_times(golden.repartition(7).orderBy("InvoiceNo")).collect())
    assert a == b


def test_sessions_span_day_buckets(spark):
    # Made-up lines: one session crossing midnight in 10-minute steps, then a gap.
    rows = [
        ("1", "11111", "A", 1, T(2024, 1, 1, 23, 50), Decimal("1.00"), "7", "UK"),
        ("2", "22222", "B", 1, T(2024, 1, 2, 0, 0), Decimal("1.00"), "7", "UK"),
        ("3", "33333", "C", 1, T(2024, 1, 2, 0, 15), Decimal("1.00"), "7", "UK"),
        ("4", "44444", "D", 1, T(2024, 1, 2, 0, 30, 1), Decimal("1.00"), "7", "UK"),
        ("5", "55555", "E", 1, T(2024, 1, 4, 0, 0), Decimal("1.00"), "7", "UK"),
    ]
    df = spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)
    ids = {r.InvoiceNo: (r.SessionID, r.NewSession) for r in sessions.sessionize(df).collect()}
    assert ids == {"1": (1, True), "2": (1, False), "3": (1, False), "4": (2, True), "5": (3, True)}

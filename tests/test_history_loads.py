"""A load redoes only the sessions that its lines can change, and a bucket has few files."""

import datetime as dt
from collections import Counter

from basketflow.operators import sessions
from basketflow.plans.storage import FeatureStore
from basketflow.sources import tables

START = dt.datetime(2025, 1, 1, 9)


def _lines(spark, *rows):
    """Made-up lines from (customer, minute, code)."""
    at = lambda minute: None if minute is None else START + dt.timedelta(minutes=minute)
    full = [("1", code, None, 1, at(minute), None, customer, "France") for customer, minute, code in rows]
    return spark.createDataFrame(full, tables.INVOICE_LINES_SCHEMA)


def test_a_bucket_is_written_by_one_task(spark, tmp_path):
    rows = [(str(i % 50), i, f"A{i:04d}") for i in range(2000)]
    FeatureStore(spark, str(tmp_path)).merge(_lines(spark, *rows).repartition(8), 0)
    files = Counter(p.parent.name for p in (tmp_path / "log" / "step=0").glob("bucket=*/*.parquet"))
    assert files and set(files.values()) == {1}

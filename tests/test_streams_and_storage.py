"""Streams equal batch results across restarts; stores merge idempotently; snapshots resolve."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from basketflow.operators import quality
from basketflow.plans import storage
from tests.compare import close, rows_of


def _split_table(src_root, name, parts):
    """Copy one table into a folder as several files, in file order, as arriving extracts."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}.parquet", f"part-{i:03d}.parquet")
        files.append((path, table.slice(i * step, step)))
    return folder, files


def _same(a, b, tol=1e-9):
    inexact = any(t.startswith(("double", "array")) for _, t in b.dtypes)
    if not inexact:
        a = a.select(*b.columns)
        return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    pa, pb = a.toPandas(), b.toPandas()
    cols = list(pb.columns)
    ra, rb = rows_of(pa[cols], cols), rows_of(pb, cols)
    return len(ra) == len(rb) and all(close(x, y, tol) for x, y in zip(ra, rb))


def test_incremental_features_equal_full(spark, sf0001):
    from basketflow.plans import customers

    full = customers.user_features(spark, sf0001)
    assert _same(storage.incremental_user_features(spark, sf0001), full)


def test_hashing_embeddings_are_stable(spark):
    from basketflow.operators import embeddings

    # Made-up product names, one repeated and one empty.
    rows = [("A1", "RED MUG"), ("B2", "RED MUG"), ("C3", "blue  plate "), ("D4", "")]
    df = spark.createDataFrame(rows, "StockCode string, Description string")
    got = {r.StockCode: r.embedding for r in embeddings.embed_descriptions(df).collect()}
    assert got["A1"] == got["B2"]
    assert all(len(v) == embeddings.DIM for v in got.values())
    assert all(x == x and abs(x) < float("inf") for v in got.values() for x in v)

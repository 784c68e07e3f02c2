"""State that outlives the object that wrote it, whole publishes, strict requests and text that comes back as written."""

import datetime as dt
import decimal
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.operators import quality
from basketflow.plans import  storage
from basketflow.sources import ingest, sinks, tables


def rows(df):
    return sorted(map(repr, df.collect()))


def test_feature_store_goes_on_after_reopening(spark, sf0001):
    lines = tables.invoice_lines(spark, sf0001)
    early = F.col("InvoiceDate") < F.lit(storage.FEATURE_CUT).cast("timestamp_ntz")
    folder = tempfile.mkdtemp(prefix="features-")
    storage.FeatureStore(spark, folder).merge(lines.where(early), 1)
    storage.FeatureStore(spark, folder).merge(lines.where(~early), 2)
    store = storage.FeatureStore(spark, folder)
    customers = store.features().count()
    store.merge(lines.where(~early), 2)
    assert store.features().count() == customers == lines.select("CustomerID").dropna().distinct().count()


def test_product_code_ends_with_its_last_character(spark):
    codes = spark.createDataFrame([("12345",), ("12345\n",), ("1234",), ("12345A",), (None,)], "StockCode string")
    assert [r[0] for r in codes.select(quality.is_product_code("StockCode")).collect()] == [True, False, False, True, False]


def test_csv_extract_comes_back_as_written(spark):
    time = dt.datetime(2024, 1, 2, 3, 4, 5, 678900)
    texts = [' blanks ', 'a,b', 'say "hi"', "back\\slash", "two\nlines", "É", "NULL", None]
    lines = spark.createDataFrame(
        [(f"{i}", "12345", t, i, time, decimal.Decimal("1.25"), "7", "France") for i, t in enumerate(texts)], tables.INVOICE_LINES_SCHEMA
    )
    path = tempfile.mkdtemp(prefix="csv-") + "/lines"
    sinks.write_csv(lines.withColumnsRenamed({"CustomerID": "Customer ID", "Country": " Country"}), path)
    assert rows(ingest.ingest_csv(spark, {"x": path}).drop("source")) == rows(ingest.canonical_lines(lines, "x").drop("source"))
    sinks.write_csv(lines.withColumn("Quantity", F.lit("many")), path + "-bad")
    with pytest.raises(Exception, match="MALFORMED|cannot|FAILED"):
        ingest.ingest_csv(spark, {"x": path + "-bad"}).collect()
    sinks.write_csv(lines.drop("Country"), path + "-short")
    with pytest.raises(ingest.MissingColumnsError):
        ingest.ingest_csv(spark, {"x": path + "-short"})

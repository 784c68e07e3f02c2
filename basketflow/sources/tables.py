"""Input tables: fixed schemas and readers.

Every table is read with an explicit schema so that types never depend on
inference, and Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate timestamp_ntz, UnitPrice decimal(12,2), CustomerID string, Country string"
)
# The older extract keeps the types of a spreadsheet export.
LEGACY_INVOICE_LINES_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID double, Country string"
)
PRODUCT_CATALOG_SCHEMA = "StockCode string, Description string, updated_at timestamp_ntz"
PRICE_LIST_SCHEMA = "StockCode string, Price decimal(12,2)"
DISCOUNT_FEEDBACK_SCHEMA = (
    "feedback_id bigint, CustomerID string, TotalPurchases double, AvgBasketSize double, "
    "CancellationRate double, LastPurchaseDays double, AbandonmentRate double, "
    "given_discount int, purchased int, event_time timestamp"
)
OFFER_REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, body string"

SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "legacy_invoice_lines": LEGACY_INVOICE_LINES_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
    "price_list": PRICE_LIST_SCHEMA,
    "discount_feedback": DISCOUNT_FEEDBACK_SCHEMA,
    "offer_requests": OFFER_REQUESTS_SCHEMA,
}

LINE_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoice_lines")


def legacy_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "legacy_invoice_lines")


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")


def price_list(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_list")


def discount_feedback(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "discount_feedback")


def offer_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offer_requests")

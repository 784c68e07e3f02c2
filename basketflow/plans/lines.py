"""Line-level jobs: ingest of both extracts, cleaning, quality reports and product lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.ids import canonical_float_id
from basketflow.operators import catalog, quality
from basketflow.session import scratch_path
from basketflow.sources import ingest, sinks, tables

EXTRACTS = ("invoice_lines", "legacy_invoice_lines")


def ingest_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both extracts, checked and canonicalised, written as one unified line table."""
    unified = ingest.ingest(spark, root, EXTRACTS)
    return sinks.materialize(spark, unified, out or scratch_path(spark, "unified_lines"))


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which of the eight required columns each extract has after header normalisation."""
    headers = {name: spark.read.parquet(tables.table_path(root, name)).columns for name in EXTRACTS}
    return ingest.column_presence(spark, headers)


def canonical_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw float customer number of the older extract and its text id."""
    raw = tables.legacy_invoice_lines(spark, root).select(F.col("CustomerID").alias("raw_customer_id"))
    return (
        raw.where(F.col("raw_customer_id").isNotNull())
        .groupBy("raw_customer_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .select("raw_customer_id", canonical_float_id("raw_customer_id").alias("CustomerID"), "line_count")
    )


def clean_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean lines, exported as headered CSV beside their cleaning report."""
    lines = tables.invoice_lines(spark, root)
    clean = quality.clean_transactions(lines)
    folder = out or scratch_path(spark, "clean_transactions")
    sinks.write_csv(clean, os.path.join(folder, "lines"))
    sinks.write_parquet(quality.cleaning_report(lines), os.path.join(folder, "report"))
    return clean


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Original, removed per reason, and final line counts of the cleaning step."""
    return quality.cleaning_report(tables.invoice_lines(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Null customers, null codes and non-positive quantities of the main extract."""
    return quality.quality_report(tables.invoice_lines(spark, root))


def problem_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A few lines that break the quality rules, for a person to inspect."""
    return quality.problem_rows(tables.invoice_lines(spark, root), n)


def validate_clean_transactions(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Violations per clean-data rule; strict mode raises on the first failing rule."""
    return quality.validate_clean(tables.invoice_lines(spark, root), strict=strict)


def distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Distinct code and description pairs on all lines, null text as 'Unknown'."""
    return quality.distinct_products(tables.invoice_lines(spark, root))


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows with canonical codes and no missing code or description."""
    return catalog.clean_catalog(tables.product_catalog(spark, root))


def product_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """The current description of each product code."""
    return catalog.product_descriptions(catalog.clean_catalog(tables.product_catalog(spark, root)))


def discounted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog code at list price and at 5 and 10 percent off."""
    codes = product_descriptions(spark, root)
    return catalog.discounted_prices(codes, tables.price_list(spark, root))


# ---------------------------------------------------------------- SQL statements
_PRODUCT_CODE = "regexp_full_match(StockCode, '[A-Za-z0-9]{5,6}')"

CLEAN_TRANSACTIONS_SQL = f"""
SELECT * FROM invoice_lines
WHERE CustomerID IS NOT NULL AND Quantity > 0 AND StockCode IS NOT NULL AND {_PRODUCT_CODE}
"""

CLEANING_REPORT_SQL = f"""
WITH r AS (
  SELECT CASE WHEN CustomerID IS NULL THEN 'missing_customer'
              WHEN Quantity IS NULL OR Quantity <= 0 THEN 'bad_quantity'
              WHEN StockCode IS NULL OR NOT {_PRODUCT_CODE} THEN 'non_product_code' END AS reason
  FROM invoice_lines
)
SELECT CAST(COUNT(*) AS BIGINT) AS original_rows,
       CAST(COUNT(*) FILTER (WHERE reason = 'missing_customer') AS BIGINT) AS missing_customer_rows,
       CAST(COUNT(*) FILTER (WHERE reason = 'bad_quantity') AS BIGINT) AS bad_quantity_rows,
       CAST(COUNT(*) FILTER (WHERE reason = 'non_product_code') AS BIGINT) AS non_product_code_rows,
       CAST(COUNT(reason) AS BIGINT) AS removed_rows,
       CAST(COUNT(*) - COUNT(reason) AS BIGINT) AS final_rows
FROM r
"""

QUALITY_REPORT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) AS missing_customer,
       CAST(COUNT(*) FILTER (WHERE StockCode IS NULL) AS BIGINT) AS missing_stock_code,
       CAST(COUNT(*) FILTER (WHERE Quantity <= 0) AS BIGINT) AS invalid_quantity
FROM invoice_lines
"""

VALIDATE_CLEAN_TRANSACTIONS_SQL = """
SELECT rule_order, rule, violations, violations = 0 AS passed FROM (
  SELECT 1::INTEGER AS rule_order, 'customer_id_missing' AS rule,
         CAST(COUNT(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) AS violations FROM invoice_lines
  UNION ALL
  SELECT 2, 'quantity_not_positive', CAST(COUNT(*) FILTER (WHERE Quantity <= 0) AS BIGINT) FROM invoice_lines
  UNION ALL
  SELECT 3, 'stock_code_missing', CAST(COUNT(*) FILTER (WHERE StockCode IS NULL) AS BIGINT) FROM invoice_lines
) AS r
ORDER BY rule_order
"""

DISTINCT_PRODUCTS_SQL = """
SELECT DISTINCT StockCode, coalesce(Description, 'Unknown') AS Description FROM invoice_lines
"""

CANONICAL_CUSTOMER_IDS_SQL = """
SELECT CustomerID AS raw_customer_id,
       CASE WHEN isnan(CustomerID) THEN NULL ELSE TRY_CAST(trunc(CustomerID) AS BIGINT)::VARCHAR END AS CustomerID,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM legacy_invoice_lines WHERE CustomerID IS NOT NULL GROUP BY 1
"""

_CANONICAL_CATALOG = """
cat AS (
  SELECT nullif(trim(split_part(trim(StockCode), '.', 1)), '') AS StockCode, Description, updated_at
  FROM product_catalog
),
clean AS (SELECT * FROM cat WHERE StockCode IS NOT NULL AND Description IS NOT NULL),
current AS (
  SELECT StockCode, arg_max(Description, (updated_at, Description)) AS Description
  FROM clean GROUP BY StockCode
)
"""

CLEAN_CATALOG_SQL = "WITH" + _CANONICAL_CATALOG + "SELECT * FROM clean"

PRODUCT_DESCRIPTIONS_SQL = "WITH" + _CANONICAL_CATALOG + "SELECT * FROM current"

DISCOUNTED_PRICES_SQL = "WITH" + _CANONICAL_CATALOG + """,
prices AS (
  SELECT nullif(trim(split_part(trim(StockCode), '.', 1)), '') AS StockCode, MAX(Price) AS Price
  FROM price_list GROUP BY 1
),
priced AS (
  SELECT c.StockCode, CAST(coalesce(p.Price, 10.00) AS DECIMAL(12,2)) AS original_price
  FROM current c LEFT JOIN prices p USING (StockCode)
)
SELECT StockCode, original_price,
       CAST(round(original_price * 0.95, 2) AS DECIMAL(12,2)) AS price_5pct,
       CAST(round(original_price * 0.90, 2) AS DECIMAL(12,2)) AS price_10pct
FROM priced
"""

INGEST_EXTRACTS_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       nullif(trim(split_part(trim(CustomerID), '.', 1)), '') AS CustomerID, Country,
       'invoice_lines' AS source
FROM invoice_lines
UNION ALL
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
       CAST(round(CAST(UnitPrice AS DECIMAL(20,6)), 2) AS DECIMAL(12,2)) AS UnitPrice,
       CASE WHEN CustomerID IS NULL OR isnan(CustomerID) THEN NULL
            ELSE TRY_CAST(trunc(CustomerID) AS BIGINT)::VARCHAR END AS CustomerID,
       Country, 'legacy_invoice_lines' AS source
FROM legacy_invoice_lines
"""

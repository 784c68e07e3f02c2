"""Customer jobs over invoice lines: flags, sessions, labels, features and reports.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over views named after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import abandonment, features, quality, sessions
from basketflow.session import scratch_path
from basketflow.sources import sinks, tables

LOOKUP_CUSTOMER_ID = 200000.0


def labelled_lines(spark: SparkSession, root: str, keep_inactive: bool = False) -> DataFrame:
    return abandonment.detect_abandonment(tables.invoice_lines(spark, root), keep_inactive=keep_inactive)


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    return features.user_features(labelled_lines(spark, root), latest_invoice_date(spark, root))


def customer_training_set(spark: SparkSession, root: str) -> DataFrame:
    return features.training_set(customer_features(spark, root))


def flag_cancelled_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line with IsCancelled and IsValidPurchase."""
    return quality.flag_cancelled(tables.invoice_lines(spark, root))


def event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Customer lines with fractional minutes since the customer's previous line."""
    return sessions.event_gaps(tables.invoice_lines(spark, root))


def sessionize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Customer lines with SessionID and NewSession (15-minute gap rule)."""
    return sessions.sessionize(tables.invoice_lines(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Items, quantity and completion per customer session with a valid purchase."""
    return sessions.session_summary(tables.invoice_lines(spark, root))


def customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every customer session with its span, line counts and completion."""
    return sessions.customer_sessions(tables.invoice_lines(spark, root))


def latest_invoice_date(spark: SparkSession, root: str) -> DataFrame:
    """The anchor date for inactivity: latest time over lines with a customer."""
    return abandonment.latest_invoice_date(tables.invoice_lines(spark, root))


def inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose last valid purchase is over 60 whole days before the latest date."""
    return abandonment.inactive_customers(tables.invoice_lines(spark, root))


def detect_abandonment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labelled line table, written to ``out`` (default: a new scratch folder) and read back."""
    path = out or scratch_path(spark, "labelled_lines")
    return sinks.materialize(spark, labelled_lines(spark, root), path)


def abandonment_report(spark: SparkSession, root: str) -> DataFrame:
    """Totals of cancelled, incomplete and abandoned lines and inactive customers."""
    return abandonment.abandonment_report(labelled_lines(spark, root, keep_inactive=True))


def user_features(spark: SparkSession, root: str) -> DataFrame:
    """Six behaviour features per customer, dated at the data's latest time."""
    return customer_features(spark, root)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Classifier rows: five features and the binary abandonment target."""
    return customer_training_set(spark, root)


def abandoners_value(spark: SparkSession, root: str) -> DataFrame:
    """Which customers abandon most and what they are worth, ranked by net spend."""
    return features.abandoners_value(customer_features(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Training rows, positive share and the majority-class rate."""
    return features.class_balance(customer_training_set(spark, root))


def sample_abandoners(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """A report sample: the first customers, by id, who abandoned anything."""
    return features.sample_abandoners(customer_features(spark, root), n)


def customer_feature_lookup(spark: SparkSession, root: str, customer_id=LOOKUP_CUSTOMER_ID) -> DataFrame:
    """One customer's feature row by text or numeric id."""
    return features.customer_feature_lookup(tables.invoice_lines(spark, root), customer_id)


def split_training_set(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable, unstratified train/test assignment per customer."""
    return features.split_training_set(customer_training_set(spark, root), test_size, seed)


def recency_classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the recency rule 'LastPurchaseDays > 60' against Target."""
    training = customer_training_set(spark, root).select(
        (F.col("LastPurchaseDays") > abandonment.INACTIVE_DAYS).cast("int").alias("predicted"),
        F.col("Target").alias("actual"),
    )
    return features.classification_metrics(training)


# ---------------------------------------------------------------- SQL statements
# Shared building blocks: customer lines, distinct times, sessions, labels.
_SESSION_CTES = """
lines AS (
  SELECT * FROM invoice_lines WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
),
times AS (SELECT DISTINCT CustomerID, InvoiceDate FROM lines),
gaps AS (
  SELECT CustomerID, InvoiceDate,
         lag(InvoiceDate) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate) AS prev
  FROM times
),
flags AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(InvoiceDate) - epoch_us(prev) > 900000000
                 THEN 1 ELSE 0 END AS new_session
  FROM gaps
),
sess AS (
  SELECT CustomerID, InvoiceDate, prev, new_session = 1 AS NewSession,
         CAST(SUM(new_session) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS SessionID
  FROM flags
),
valid AS (
  SELECT l.*, s.SessionID FROM lines l JOIN sess s USING (CustomerID, InvoiceDate)
  WHERE l.Quantity > 0 AND NOT (l.InvoiceNo LIKE 'C%')
),
summary AS (
  SELECT CustomerID, SessionID, CAST(COUNT(DISTINCT StockCode) AS BIGINT) AS ItemCount,
         CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity,
         COUNT(DISTINCT StockCode) >= 2 AND SUM(Quantity) > 0 AS Completed
  FROM valid GROUP BY CustomerID, SessionID
),
maxd AS (SELECT MAX(InvoiceDate) AS max_date FROM lines),
lastp AS (SELECT CustomerID, MAX(InvoiceDate) AS last_purchase FROM valid GROUP BY CustomerID),
inactive AS (
  SELECT CustomerID, last_purchase,
         CAST(floor((epoch_us(max_date) - epoch_us(last_purchase)) / 86400000000.0) AS BIGINT)
           AS days_since_last_purchase
  FROM lastp, maxd
  WHERE floor((epoch_us(max_date) - epoch_us(last_purchase)) / 86400000000.0) > 60
),
labelled AS (
  SELECT l.InvoiceNo, l.StockCode, l.Description, l.Quantity, l.InvoiceDate, l.UnitPrice,
         l.CustomerID, l.Country, s.SessionID,
         coalesce(l.InvoiceNo LIKE 'C%', false) AS IsCancelled,
         coalesce(m.Completed, false) AS Completed,
         NOT coalesce(m.Completed, false) OR i.CustomerID IS NOT NULL AS Abandoned,
         i.CustomerID IS NOT NULL AS Inactive
  FROM lines l
  JOIN sess s USING (CustomerID, InvoiceDate)
  LEFT JOIN summary m ON m.CustomerID = l.CustomerID AND m.SessionID = s.SessionID
  LEFT JOIN inactive i ON i.CustomerID = l.CustomerID
),
feats AS (
  SELECT CustomerID,
         CAST(COUNT(DISTINCT InvoiceNo) AS BIGINT) AS TotalPurchases,
         AVG(CASE WHEN Quantity < 0 THEN 0 WHEN Quantity > 100 THEN 100 ELSE Quantity END)::DOUBLE
           AS AvgBasketSize,
         AVG(CASE WHEN IsCancelled THEN 1.0 ELSE 0.0 END)::DOUBLE AS CancellationRate,
         CAST(floor((epoch_us((SELECT MAX(InvoiceDate) FROM lines)) - epoch_us(MAX(InvoiceDate)))
              / 86400000000.0) AS BIGINT) AS LastPurchaseDays,
         CAST(coalesce(SUM(Quantity * UnitPrice), 0) AS DECIMAL(38,2)) AS TotalSpent,
         AVG(CASE WHEN Abandoned THEN 1.0 ELSE 0.0 END)::DOUBLE AS AbandonmentRate
  FROM labelled GROUP BY CustomerID
),
training AS (
  SELECT CustomerID, TotalPurchases, AvgBasketSize, CancellationRate, LastPurchaseDays,
         CAST(TotalSpent AS DOUBLE) AS TotalSpent, CAST(AbandonmentRate > 0.5 AS INTEGER) AS Target
  FROM feats
)
"""

FLAG_CANCELLED_LINES_SQL = """
SELECT *, coalesce(InvoiceNo LIKE 'C%', false) AS IsCancelled,
       coalesce(Quantity > 0, false) AND NOT coalesce(InvoiceNo LIKE 'C%', false) AS IsValidPurchase
FROM invoice_lines
"""

EVENT_GAPS_SQL = "WITH" + _SESSION_CTES + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       (epoch_us(InvoiceDate) - epoch_us(lag(InvoiceDate) OVER (
          PARTITION BY CustomerID
          ORDER BY InvoiceDate, InvoiceNo NULLS FIRST, StockCode NULLS FIRST, Quantity NULLS FIRST,
                   UnitPrice NULLS FIRST, Description NULLS FIRST, Country NULLS FIRST))) / 60000000.0 AS TimeDiff
FROM lines
"""

SESSIONIZE_LINES_SQL = "WITH" + _SESSION_CTES + """
SELECT l.*, s.SessionID, s.NewSession FROM lines l JOIN sess s USING (CustomerID, InvoiceDate)
"""

SESSION_SUMMARY_SQL = "WITH" + _SESSION_CTES + "SELECT * FROM summary"

CUSTOMER_SESSIONS_SQL = "WITH" + _SESSION_CTES + """,
spans AS (
  SELECT l.CustomerID, s.SessionID, MIN(l.InvoiceDate) AS session_start, MAX(l.InvoiceDate) AS session_end,
         CAST(COUNT(*) AS BIGINT) AS line_count,
         CAST(COUNT(*) FILTER (WHERE l.InvoiceNo LIKE 'C%') AS BIGINT) AS cancelled_lines,
         CAST(COUNT(*) FILTER (WHERE l.Quantity > 0 AND NOT (l.InvoiceNo LIKE 'C%')) AS BIGINT) AS valid_lines
  FROM lines l JOIN sess s USING (CustomerID, InvoiceDate) GROUP BY l.CustomerID, s.SessionID
)
SELECT p.CustomerID, p.SessionID, session_start, session_end, line_count, cancelled_lines, valid_lines,
       coalesce(m.ItemCount, 0)::BIGINT AS ItemCount, coalesce(m.TotalQuantity, 0)::BIGINT AS TotalQuantity,
       coalesce(m.Completed, false) AS Completed
FROM spans p LEFT JOIN summary m USING (CustomerID, SessionID)
"""

LATEST_INVOICE_DATE_SQL = "SELECT MAX(InvoiceDate) AS max_date FROM invoice_lines WHERE CustomerID IS NOT NULL"

INACTIVE_CUSTOMERS_SQL = "WITH" + _SESSION_CTES + "SELECT * FROM inactive"

DETECT_ABANDONMENT_SQL = "WITH" + _SESSION_CTES + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       SessionID, IsCancelled, Completed, Abandoned
FROM labelled
"""

ABANDONMENT_REPORT_SQL = "WITH" + _SESSION_CTES + """
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE IsCancelled) AS BIGINT) AS cancelled_rows,
       CAST(COUNT(*) FILTER (WHERE NOT Completed) AS BIGINT) AS incomplete_rows,
       CAST(COUNT(DISTINCT CASE WHEN Inactive THEN CustomerID END) AS BIGINT) AS inactive_customers,
       CAST(COUNT(*) FILTER (WHERE Abandoned) AS BIGINT) AS abandoned_rows,
       100.0 * COUNT(*) FILTER (WHERE Abandoned) / COUNT(*) AS abandoned_pct
FROM labelled
"""

USER_FEATURES_SQL = "WITH" + _SESSION_CTES + "SELECT * FROM feats"

TRAINING_SET_SQL = "WITH" + _SESSION_CTES + "SELECT * FROM training"

ABANDONERS_VALUE_SQL = "WITH" + _SESSION_CTES + """
SELECT CAST(row_number() OVER (ORDER BY TotalSpent DESC, CustomerID ASC) AS INTEGER) AS rank,
       CustomerID, AbandonmentRate, TotalSpent, TotalPurchases, LastPurchaseDays
FROM feats WHERE AbandonmentRate > 0.5
"""

CLASS_BALANCE_SQL = "WITH" + _SESSION_CTES + """
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(Target) AS BIGINT) AS positives,
       100.0 * SUM(Target) / COUNT(*) AS positive_pct,
       greatest(100.0 * SUM(Target) / COUNT(*), 100.0 - 100.0 * SUM(Target) / COUNT(*)) AS majority_pct
FROM training
"""

SAMPLE_ABANDONERS_SQL = "WITH" + _SESSION_CTES + """
SELECT * FROM feats WHERE AbandonmentRate > 0 ORDER BY CustomerID LIMIT 3
"""

CUSTOMER_FEATURE_LOOKUP_SQL = "WITH" + _SESSION_CTES + """
SELECT * FROM feats WHERE CustomerID = '200000'
"""

RECENCY_CLASSIFICATION_METRICS_SQL = "WITH" + _SESSION_CTES + """,
c AS (
  SELECT COUNT(*) FILTER (WHERE LastPurchaseDays > 60 AND Target = 1) AS tp,
         COUNT(*) FILTER (WHERE LastPurchaseDays > 60 AND Target = 0) AS fp,
         COUNT(*) FILTER (WHERE LastPurchaseDays <= 60 AND Target = 1) AS fn,
         COUNT(*) FILTER (WHERE LastPurchaseDays <= 60 AND Target = 0) AS tn
  FROM training
),
r AS (
  SELECT *, CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0.0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM c
)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       accuracy::DOUBLE AS accuracy, precision::DOUBLE AS precision, recall::DOUBLE AS recall,
       (CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END)::DOUBLE AS f1
FROM r
"""


# ---------------------------------------------------------------- approximate statistics
def approx_last_purchase_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of days since last purchase across customers, to pick inactivity cuts."""
    from basketflow.operators.sketches import approx_quantiles

    return approx_quantiles(customer_features(spark, root), "LastPurchaseDays")


def approx_distinct_invoices(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct invoices per customer (the TotalPurchases feature)."""
    from basketflow.operators.sketches import approx_distinct_per_key

    lines = tables.invoice_lines(spark, root).where(F.col("CustomerID").isNotNull())
    return approx_distinct_per_key(lines, "CustomerID", "InvoiceNo").withColumnRenamed(
        "estimated", "estimated_invoices"
    )


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least 1 % of clean lines, in one aggregation pass."""
    from basketflow.operators.sketches import heavy_hitters

    return heavy_hitters(quality.clean_transactions(tables.invoice_lines(spark, root)), "StockCode")

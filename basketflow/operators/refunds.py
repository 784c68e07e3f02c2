"""Refunds taken out of the purchases that they most likely undo.

A refund takes its units from the latest purchase before it that has units left, then from the next latest. So
the units on hand form a stack: a purchase puts units on top, a refund takes them off, and a purchased unit is kept if the
stack never again falls below it. That needs only running sums and minima over each product's history, no pairing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.quality import clean_transactions, is_cancelled

HISTORY = ["CustomerID", "StockCode"]


def unit_movements(lines: DataFrame) -> DataFrame:
    """Purchased and refunded units per customer, product and time; refunds of a time follow its purchases."""
    dated = lines.where(F.col("InvoiceDate").isNotNull())
    bought = clean_transactions(dated).where(~is_cancelled()).withColumns({"is_refund": F.lit(False), "units": F.col("Quantity")})
    returned = dated.where(F.col("CustomerID").isNotNull() & is_cancelled() & (F.col("Quantity") < 0)).withColumns(
        {"is_refund": F.lit(True), "units": -F.col("Quantity")}
    )
    return bought.unionByName(returned).groupBy(*HISTORY, "InvoiceDate", "is_refund").agg(F.sum("units").alias("units"))


def match_refunds(lines: DataFrame) -> DataFrame:
    """Every purchase and refund of :func:`unit_movements` with ``matched``, its units that were refunded or covered.

    Lines are summed by time before they are sorted, so the history of one customer's product has at most two rows
    for each time.
    """
    history = Window.partitionBy(*HISTORY)
    so_far = history.orderBy("InvoiceDate", "is_refund").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_now = history.orderBy(F.desc("InvoiceDate"), F.desc("is_refund")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.when(F.col("is_refund"), -F.col("units")).otherwise(F.col("units"))
    rows = unit_movements(lines).withColumn("_sum", F.sum(change).over(so_far))
    # Refunds that found nothing to take so far; without them the sum would fall below an empty stack.
    rows = rows.withColumn("_missed", F.greatest(F.lit(0), -F.min("_sum").over(so_far)))
    rows = rows.withColumn("_stack", F.col("_sum") + F.col("_missed"))
    rows = rows.withColumns({
        "_lowest": F.min("_stack").over(from_now),
        "_missed_before": F.coalesce(F.lag("_missed").over(history.orderBy("InvoiceDate", "is_refund")), F.lit(0)),
    })
    kept = F.greatest(F.lit(0), F.col("_lowest") - (F.col("_stack") - F.col("units")))
    uncovered = F.col("_missed") - F.col("_missed_before")
    matched = F.col("units") - F.when(F.col("is_refund"), uncovered).otherwise(kept)
    return rows.select(*HISTORY, "InvoiceDate", "is_refund", "units", matched.alias("matched"))


def net_purchases(matched: DataFrame) -> DataFrame:
    """Purchased, refunded and kept units of every purchase; fully refunded ones stay."""
    return matched.where(~F.col("is_refund")).select(
        *HISTORY, "InvoiceDate", F.col("units").alias("purchased"), F.col("matched").alias("refunded"), (F.col("units") - F.col("matched")).alias("kept")
    )


def uncovered_refunds(matched: DataFrame) -> DataFrame:
    """Refunded units that no earlier purchase had left, per customer, product and time."""
    return matched.where(F.col("is_refund") & (F.col("matched") < F.col("units"))).select(
        *HISTORY, "InvoiceDate", F.col("units").alias("refund_units"), (F.col("units") - F.col("matched")).alias("uncovered")
    )

"""Abandonment labels: latest date, inactive customers and per-line labels.

A line is abandoned when its session is not completed or its customer is
inactive; a cancelled line inside a completed session of an active customer is
not abandoned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.timefn import elapsed_days
from basketflow.session import checkpoint_root
from basketflow.operators.quality import is_cancelled, is_valid_purchase
from basketflow.operators.sessions import (
    GAP_MINUTES, MIN_ITEMS, bought_code, completed_sessions, customer_lines, session_summary_from_times, session_times,
)

INACTIVE_DAYS = 60

LABEL_COLUMNS = ["SessionID", "IsCancelled", "Completed", "Abandoned"]


def latest_invoice_date(lines: DataFrame) -> DataFrame:
    """One row, ``max_date``: the latest time over lines that have a customer."""
    return lines.where(F.col("CustomerID").isNotNull()).agg(F.max("InvoiceDate").alias("max_date"))


def inactive_customers(lines: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """Customers whose last valid purchase is more than ``days`` whole days before max_date."""
    bought = F.when(is_valid_purchase(), F.col("InvoiceDate"))
    return long_inactive(customer_lines(lines).select("CustomerID", "InvoiceDate", bought.alias("_bought_at")), days)


def long_inactive(times: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """:func:`inactive_customers` from CustomerID, InvoiceDate and ``_bought_at``, the time of a valid purchase, else null."""
    max_date = times.agg(F.max("InvoiceDate").alias("_max_date"))
    last = times.where(F.col("_bought_at").isNotNull()).groupBy("CustomerID").agg(F.max("_bought_at").alias("last_purchase"))
    # max_date is a single row, so the broadcast has a fixed size.
    return (
        last.crossJoin(F.broadcast(max_date))
        .withColumn("days_since_last_purchase", elapsed_days("last_purchase", "_max_date"))
        .where(F.col("days_since_last_purchase") > days)
        .select("CustomerID", "last_purchase", "days_since_last_purchase")
    )


def labelled_times(lines: DataFrame, gap_minutes: int = GAP_MINUTES, min_items: int = MIN_ITEMS,
                   inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Distinct (customer, time) with SessionID, Completed and the customer's inactivity."""
    # Lines are summed up by time in one pass. Everything else follows from this small table, which is written
    # once (to the checkpoint folder) instead of being recomputed for each use.
    checkpoint_root(lines.sparkSession)
    bought = customer_lines(lines).groupBy("CustomerID", "InvoiceDate").agg(
        F.min(bought_code()).alias("_least"), F.max(bought_code()).alias("_greatest"),
        F.max(F.when(is_valid_purchase(), F.col("InvoiceDate"))).alias("_bought_at"),
    ).checkpoint()
    sessions = session_times(bought, gap_minutes).select("CustomerID", "InvoiceDate", "SessionID")
    times = bought.join(sessions, ["CustomerID", "InvoiceDate"]).checkpoint()
    if min_items == 2:
        completed = completed_sessions(times)
    else:
        completed = session_summary_from_times(lines, times, min_items).where("Completed").select("CustomerID", "SessionID")
    # One row for each time of a customer, so even the largest account has few; adaptive execution splits it if need be.
    inactive = long_inactive(bought, inactive_days).select("CustomerID", F.lit(True).alias("_inactive"))
    return (
        times.join(completed.withColumn("_completed", F.lit(True)), ["CustomerID", "SessionID"], "left")
        .join(inactive, "CustomerID", "left")
        .select(
            "CustomerID", "InvoiceDate", "SessionID",
            F.coalesce("_completed", F.lit(False)).alias("Completed"),
            F.coalesce("_inactive", F.lit(False)).alias("Inactive"),
        )
    )


def detect_abandonment(lines: DataFrame, gap_minutes: int = GAP_MINUTES, min_items: int = MIN_ITEMS,
                       inactive_days: int = INACTIVE_DAYS, keep_inactive: bool = False) -> DataFrame:
    """Label every customer line with SessionID, IsCancelled, Completed and Abandoned.

    Lines without a customer or a time are dropped; repeats stay. With
    ``keep_inactive`` the customer's inactivity flag is kept as ``Inactive``.
    """
    labels = labelled_times(lines, gap_minutes, min_items, inactive_days)
    base = customer_lines(lines)
    out = base.join(labels, ["CustomerID", "InvoiceDate"]).withColumns({
        "IsCancelled": is_cancelled(),
        "Abandoned": ~F.col("Completed") | F.col("Inactive"),
    })
    cols = [*base.columns, *LABEL_COLUMNS] + (["Inactive"] if keep_inactive else [])
    return out.select(*cols)


def abandonment_report(labelled: DataFrame) -> DataFrame:
    """Totals of the labels; ``labelled`` must carry ``Inactive`` (keep_inactive=True)."""
    return labelled.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("IsCancelled").alias("cancelled_rows"),
        F.count_if(~F.col("Completed")).alias("incomplete_rows"),
        F.count_distinct(F.when(F.col("Inactive"), F.col("CustomerID"))).alias("inactive_customers"),
        F.count_if("Abandoned").alias("abandoned_rows"),
    ).withColumn(
        "abandoned_pct",
        F.when(F.col("total_rows") > 0, F.col("abandoned_rows") * 100.0 / F.col("total_rows")),
    )

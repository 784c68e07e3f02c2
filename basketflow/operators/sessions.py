"""Sessionisation of invoice lines.

A customer's session starts at the first distinct invoice time and wherever the
gap to the previous distinct time is strictly over ``gap_minutes`` (15 minutes
stays in, 15 minutes and one second starts anew). Lines sharing customer and time
share a session.

Skew: one account may hold a large share of all lines, so sessions are never
computed with one window over a customer's lines. The work runs on the distinct
(customer, time) pairs, windowed per (customer, day bucket); buckets are then
stitched per customer over at most one row per active day, and lines pick up
their labels through one equi-join on (customer, time), which hash-partitions a
hot customer across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.timefn import MICROS_PER_DAY, MICROS_PER_MINUTE, epoch_micros
from basketflow.operators.quality import is_cancelled, is_valid_purchase

GAP_MINUTES = 15
MIN_ITEMS = 2


def customer_lines(lines: DataFrame) -> DataFrame:
    """Lines with a customer and a time; repeats stay."""
    return lines.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())


def session_times(lines: DataFrame, gap_minutes: int = GAP_MINUTES,
                  bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """One row per distinct (CustomerID, InvoiceDate) with its session.

    Columns: CustomerID, InvoiceDate, SessionID (1.. per customer, no holes),
    NewSession (the time opens a session) and GapMinutes (fractional minutes since
    the customer's previous distinct time; null at the first).
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    times = (
        customer_lines(lines)
        .select("CustomerID", "InvoiceDate")
        .distinct()
        .withColumn("_us", epoch_micros("InvoiceDate"))
        .withColumn("_bucket", F.floor(F.col("_us") / F.lit(float(bucket_micros))).cast("bigint"))
    )
    in_bucket = Window.partitionBy("CustomerID", "_bucket").orderBy("_us")
    times = times.withColumn("_prev", F.lag("_us").over(in_bucket))
    times = times.withColumn(
        "_start", (F.col("_prev").isNotNull() & ((F.col("_us") - F.col("_prev")) > gap)).cast("int")
    ).withColumn(
        "_seq", F.sum("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    buckets = times.groupBy("CustomerID", "_bucket").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.sum("_start").alias("_inner")
    )
    by_customer = Window.partitionBy("CustomerID").orderBy("_bucket")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(by_customer))
    buckets = buckets.withColumn(
        "_head", (F.col("_prev_last").isNull() | ((F.col("_first") - F.col("_prev_last")) > gap)).cast("bigint")
    ).withColumn(
        "_before",
        F.coalesce(
            F.sum(F.col("_head") + F.col("_inner")).over(
                by_customer.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("CustomerID", "_bucket", "_prev_last", "_head", "_before")
    joined = times.join(buckets, ["CustomerID", "_bucket"])
    prev_any = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    return joined.select(
        "CustomerID",
        "InvoiceDate",
        (F.col("_before") + F.col("_head") + F.col("_seq")).cast("bigint").alias("SessionID"),
        F.when(F.col("_prev").isNull(), F.col("_head") == 1).otherwise(F.col("_start") == 1).alias("NewSession"),
        ((F.col("_us") - prev_any) / F.lit(float(MICROS_PER_MINUTE))).alias("GapMinutes"),
    )


def sessionize(lines: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Every customer line with SessionID and NewSession; repeats stay."""
    times = session_times(lines, gap_minutes).drop("GapMinutes")
    base = customer_lines(lines)
    return base.join(times, ["CustomerID", "InvoiceDate"]).select(*base.columns, "SessionID", "NewSession")


def event_gaps(lines: DataFrame) -> DataFrame:
    """Every customer line with TimeDiff, fractional minutes since the previous line.

    Among lines of one customer at one time exactly one carries the gap from the
    previous distinct time (null at the customer's first time); the others carry 0.0.
    """
    times = session_times(lines).select("CustomerID", "InvoiceDate", "GapMinutes")
    base = customer_lines(lines)
    joined = base.join(times, ["CustomerID", "InvoiceDate"])
    # The (customer, time) partitioning of the join is reused by this window.
    tie = Window.partitionBy("CustomerID", "InvoiceDate").orderBy(
        "InvoiceNo", "StockCode", "Quantity", "UnitPrice", "Description", "Country"
    )
    rn = F.row_number().over(tie)
    return joined.withColumn(
        "TimeDiff", F.when(rn == 1, F.col("GapMinutes")).otherwise(F.lit(0.0))
    ).drop("GapMinutes").select(*base.columns, "TimeDiff")


def _valid_by_time(lines: DataFrame) -> DataFrame:
    """Valid purchases pre-aggregated to (customer, time, code) before any shuffle to sessions."""
    return (
        customer_lines(lines)
        .where(is_valid_purchase())
        .groupBy("CustomerID", "InvoiceDate", "StockCode")
        .agg(F.sum("Quantity").alias("_qty"))
    )


def bought_code() -> Column:
    """A number for the product of a valid purchase, null for other lines. Unlike text, its extremes add up without sorting."""
    return F.when(is_valid_purchase() & F.col("StockCode").isNotNull(), F.xxhash64("StockCode"))


def completed_sessions(times: DataFrame) -> DataFrame:
    """CustomerID and SessionID of sessions in which two different products were bought.

    ``times`` has SessionID and, for each time, the extremes ``_least`` and ``_greatest`` of :func:`bought_code`.
    """
    return times.groupBy("CustomerID", "SessionID").agg(F.min("_least").alias("_least"), F.max("_greatest").alias("_greatest")).where("_least < _greatest").select("CustomerID", "SessionID")


def session_summary_from_times(lines: DataFrame, times: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Per (CustomerID, SessionID) with a valid purchase: ItemCount, TotalQuantity, Completed."""
    valid = _valid_by_time(lines).join(
        times.select("CustomerID", "InvoiceDate", "SessionID"), ["CustomerID", "InvoiceDate"]
    )
    return (
        valid.groupBy("CustomerID", "SessionID")
        .agg(F.count_distinct("StockCode").alias("ItemCount"), F.sum("_qty").cast("bigint").alias("TotalQuantity"))
        .withColumn("Completed", (F.col("ItemCount") >= min_items) & (F.col("TotalQuantity") > 0))
    )


def session_summary(lines: DataFrame, gap_minutes: int = GAP_MINUTES, min_items: int = MIN_ITEMS) -> DataFrame:
    """Summarise valid purchases per customer session and flag completed sessions."""
    return session_summary_from_times(lines, session_times(lines, gap_minutes), min_items)


def session_parts(lines: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of these lines alone, in a form that :func:`summary_from_parts` joins with those of other lines.

    Columns: CustomerID, first and last (times), codes (distinct products of valid purchases) and quantity (null without any).
    """
    times = session_times(lines, gap_minutes).select("CustomerID", "InvoiceDate", "SessionID")
    by_time = customer_lines(lines).groupBy("CustomerID", "InvoiceDate").agg(
        F.collect_set(F.when(is_valid_purchase(), F.col("StockCode"))).alias("_codes"),
        F.sum(F.when(is_valid_purchase(), F.col("Quantity"))).alias("_qty"),
    )
    return by_time.join(times, ["CustomerID", "InvoiceDate"]).groupBy("CustomerID", "SessionID").agg(
        F.min("InvoiceDate").alias("first"), F.max("InvoiceDate").alias("last"),
        F.array_distinct(F.flatten(F.collect_list("_codes"))).alias("codes"), F.sum("_qty").alias("quantity"),
    ).drop("SessionID")


def summary_from_parts(parts: DataFrame, gap_minutes: int = GAP_MINUTES, min_items: int = MIN_ITEMS) -> DataFrame:
    """:func:`session_summary` over all lines, from the :func:`session_parts` of any division of them.

    Within a part no gap is too long, so two parts belong together where one starts no later than the gap after the other's end.
    """
    spans = parts.groupBy("CustomerID", "first").agg(F.max("last").alias("_last"))
    earlier = Window.partitionBy("CustomerID").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_end", F.max("_last").over(earlier))
    apart = F.col("_end").isNull() | (epoch_micros("first") - epoch_micros("_end") > gap_minutes * MICROS_PER_MINUTE)
    so_far = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = spans.select("CustomerID", "first", F.sum(apart.cast("bigint")).over(so_far).alias("SessionID"))
    bought = parts.where(F.col("quantity").isNotNull()).join(numbered, ["CustomerID", "first"])
    return (
        bought.groupBy("CustomerID", "SessionID")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("codes")))).cast("bigint").alias("ItemCount"),
            F.sum("quantity").cast("bigint").alias("TotalQuantity"),
        )
        .withColumn("Completed", (F.col("ItemCount") >= min_items) & (F.col("TotalQuantity") > 0))
    )


def customer_sessions(lines: DataFrame, gap_minutes: int = GAP_MINUTES, min_items: int = MIN_ITEMS) -> DataFrame:
    """Every session: span, line counts, cancellations, valid purchases and completion."""
    times = session_times(lines, gap_minutes).select("CustomerID", "InvoiceDate", "SessionID")
    per_time = (
        customer_lines(lines)
        .groupBy("CustomerID", "InvoiceDate")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count_if(is_cancelled()).alias("_cancelled"),
            F.count_if(is_valid_purchase()).alias("_valid"),
        )
        .join(times, ["CustomerID", "InvoiceDate"])
    )
    spans = per_time.groupBy("CustomerID", "SessionID").agg(
        F.min("InvoiceDate").alias("session_start"),
        F.max("InvoiceDate").alias("session_end"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.sum("_cancelled").cast("bigint").alias("cancelled_lines"),
        F.sum("_valid").cast("bigint").alias("valid_lines"),
    )
    summary = session_summary_from_times(lines, times, min_items).drop("Completed")
    out = spans.join(summary, ["CustomerID", "SessionID"], "left")
    return out.select(
        "CustomerID", "SessionID", "session_start", "session_end", "line_count",
        "cancelled_lines", "valid_lines",
        F.coalesce("ItemCount", F.lit(0)).cast("bigint").alias("ItemCount"),
        F.coalesce("TotalQuantity", F.lit(0)).cast("bigint").alias("TotalQuantity"),
        ((F.coalesce("ItemCount", F.lit(0)) >= min_items) & (F.coalesce("TotalQuantity", F.lit(0)) > 0)).alias("Completed"),
    )

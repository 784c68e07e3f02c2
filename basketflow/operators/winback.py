"""What to offer customers who stopped buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators import catalog, offers
from basketflow.operators.quality import clean_transactions, is_cancelled


def favourite_products(lines: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products that stand on most invoices of each of ``customers``; ties go to the one bought last, then to the smaller code."""
    bought = clean_transactions(lines).where(F.col("InvoiceDate").isNotNull() & ~is_cancelled())
    each = bought.join(customers.select("CustomerID"), "CustomerID", "left_semi").groupBy("CustomerID", "StockCode", "InvoiceNo").agg(F.max("InvoiceDate").alias("last"))
    counts = each.groupBy("CustomerID", "StockCode").agg(F.count("InvoiceNo").alias("invoices"), F.max("last").alias("last"))
    order = Window.partitionBy("CustomerID").orderBy(F.desc("invoices"), F.desc("last"), "StockCode")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("CustomerID", "rank", "StockCode", "invoices")


def plan_campaign(customers: DataFrame, favourites: DataFrame, descriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """``customers`` (with their ``discount``) and ``products``, their favourites in order, at list price and discounted.

    ``prices`` has each StockCode once; a product without a price costs the default one.
    """
    original = F.coalesce("Price", F.lit(catalog.DEFAULT_PRICE).cast("decimal(12,2)"))
    item = F.struct("rank", "StockCode", F.coalesce("Description", F.lit("Unknown")).alias("Description"), "invoices", original.alias("original_price"))
    # A customer has as many favourites as were asked for, so the group is bounded.
    lists = favourites.join(descriptions, "StockCode", "left").join(prices, "StockCode", "left").groupBy("CustomerID").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    offered = F.transform("_items", lambda x: F.struct(
        *(x[c].alias(c) for c in ("StockCode", "Description", "invoices", "original_price")),
        offers.discounted(x["original_price"], F.col("discount")).alias("discounted_price"),
    ))
    joined = customers.join(lists, "CustomerID", "left").withColumn("products", offered)
    nothing = F.array().cast(joined.schema["products"].dataType)
    return joined.withColumn("products", F.coalesce("products", nothing)).drop("_items")

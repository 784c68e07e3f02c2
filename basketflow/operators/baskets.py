"""Products that are bought on the same invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.quality import is_product_code, is_valid_purchase
from basketflow.session import scratch_path
from basketflow.sources import sinks

# Products of a basket that one task pairs with the rest of it.
PART_ITEMS = 500
# Rows of baskets that a task pairs on average; the pairs it counts grow with them.
TASK_ITEMS = 100_000


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (InvoiceNo, StockCode) of bought products, walk-in sales included."""
    return lines.where(is_valid_purchase() & is_product_code() & F.col("InvoiceNo").isNotNull()).select("InvoiceNo", "StockCode").distinct()


def pair_counts(items: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """Number of baskets that hold both ``first`` and ``second``, for every pair that occurs, with first < second.

    A basket of more than ``part_items`` products is cut into parts: each task pairs one part with the whole
    basket. Pairs are summed up in the task that makes them, before they move; the number of tasks grows with the items.
    """
    size = F.count("*").over(Window.partitionBy("InvoiceNo"))
    sized = items.withColumn("_parts", F.ceil(size / part_items))
    part = F.pmod(F.xxhash64("StockCode"), F.col("_parts")).alias("_part")
    left = sized.select("InvoiceNo", part, F.col("StockCode").alias("first"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)).alias("_part")
    right = sized.select("InvoiceNo", every, F.col("StockCode").alias("second"))
    tasks = items.count() // TASK_ITEMS + 8
    left, right = (side.repartition(tasks, "InvoiceNo", "_part") for side in (left, right))
    pairs = left.join(right, ["InvoiceNo", "_part"]).where(F.col("first") < F.col("second"))
    return pairs.groupBy("first", "second").agg(F.count("*").alias("both_count"))


def bought_together(lines: DataFrame, n: int = 5, part_items: int = PART_ITEMS) -> DataFrame:
    """The ``n`` products that share most baskets with each product, with confidence and lift.

    Ties go to the companion that stands in fewer baskets, then to the smaller code. Each pair is counted once and
    used in both directions.
    """
    spark = lines.sparkSession
    items = sinks.materialize(spark, basket_items(lines), scratch_path(spark, "basket_items"))
    pairs = pair_counts(items, part_items)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("first").alias("StockCode"), F.col("second").alias("companion")),
        F.struct(F.col("second").alias("StockCode"), F.col("first").alias("companion")),
    )).alias("pair"), "both_count").select("pair.*", "both_count")
    baskets = items.groupBy("StockCode").agg(F.count("*").alias("baskets"))
    order = Window.partitionBy("StockCode").orderBy(F.desc("both_count"), "companion_baskets", "companion")
    ranked = (
        both.join(baskets.select(F.col("StockCode").alias("companion"), F.col("baskets").alias("companion_baskets")), "companion")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    )
    total = items.select("InvoiceNo").distinct().agg(F.count("*").alias("total"))
    # One row, so the broadcast has a fixed size.
    return ranked.join(baskets, "StockCode").crossJoin(F.broadcast(total)).select(
        "StockCode", "rank", "companion", "both_count",
        (F.col("both_count") / F.col("baskets")).alias("confidence"),
        # Both products in one division, so that a pair's lift is the same number in both directions.
        (F.col("both_count") * F.col("total") / (F.col("baskets") * F.col("companion_baskets"))).alias("lift"),
    )

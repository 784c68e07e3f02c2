"""One-pass approximate statistics for very large line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_quantiles(df: DataFrame, column: str, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """One row per quantile with a value present in ``column`` (rank error about 1/accuracy)."""
    qs = list(quantiles)
    values = df.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    return values.select(
        F.posexplode("_v").alias("_i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("quantile"),
        F.col("value").cast("bigint").alias("value"),
    )


def approx_distinct_per_key(df: DataFrame, key: str, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per ``key``."""
    return df.groupBy(key).agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("estimated"))


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, slack: float = 0.005) -> DataFrame:
    """Values carried by at least ``support`` of rows; none under ``support - slack``.

    Counts are combined map-side, so the shuffle carries one partial count per
    value and task; the report threshold sits between the two fractions.
    """
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("estimated_lines"))
    threshold = support - slack / 2
    return counts.crossJoin(F.broadcast(total)).where(
        F.col("estimated_lines") >= F.col("_n") * threshold
    ).select(column, "estimated_lines")

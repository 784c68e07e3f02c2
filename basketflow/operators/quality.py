"""Line flags, cleaning rules and data-quality reports for invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.sources.tables import LINE_COLUMNS

# A product code is 5 or 6 ASCII letters or digits; 'POST', 'CARRIAGE' and '12345.0' are not.
PRODUCT_CODE_PATTERN = r"\A[A-Za-z0-9]{5,6}\z"

# Reasons a line leaves the clean table, in the order they are charged.
REJECT_REASONS = ("missing_customer", "bad_quantity", "non_product_code")


def is_cancelled(invoice_no: Column | str = "InvoiceNo") -> Column:
    """True when the invoice number starts with upper-case 'C'; null is false."""
    c = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    return F.coalesce(c.startswith("C"), F.lit(False))


def is_valid_purchase(quantity: str = "Quantity", invoice_no: str = "InvoiceNo") -> Column:
    """A positive quantity on a non-cancelled invoice; a null quantity is not valid."""
    return F.coalesce(F.col(quantity) > 0, F.lit(False)) & ~is_cancelled(invoice_no)


def is_product_code(code: Column | str = "StockCode") -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(c.rlike(PRODUCT_CODE_PATTERN), F.lit(False))


def flag_cancelled(lines: DataFrame) -> DataFrame:
    """Add IsCancelled and IsValidPurchase to every line."""
    return lines.withColumns({
        "IsCancelled": is_cancelled(),
        "IsValidPurchase": is_valid_purchase(),
    })


def reject_reason() -> Column:
    """First failing cleaning rule of a line, or null when the line is clean."""
    return (
        F.when(F.col("CustomerID").isNull(), F.lit(REJECT_REASONS[0]))
        .when(~F.coalesce(F.col("Quantity") > 0, F.lit(False)), F.lit(REJECT_REASONS[1]))
        .when(~is_product_code("StockCode"), F.lit(REJECT_REASONS[2]))
    )


def is_clean() -> Column:
    """Known customer, positive quantity and a product-like code.

    Cancellations have no rule of their own: they leave through the quantity rule.
    """
    return (
        F.col("CustomerID").isNotNull()
        & F.coalesce(F.col("Quantity") > 0, F.lit(False))
        & is_product_code("StockCode")
    )


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Lines fit for the recommender, all columns unchanged, repeats kept."""
    return lines.where(is_clean())


def cleaning_report(lines: DataFrame) -> DataFrame:
    """Original, removed (per first failing rule) and final line counts, in one scan."""
    reason = reject_reason()
    return lines.agg(
        F.count(F.lit(1)).alias("original_rows"),
        F.count_if(reason == REJECT_REASONS[0]).alias("missing_customer_rows"),
        F.count_if(reason == REJECT_REASONS[1]).alias("bad_quantity_rows"),
        F.count_if(reason == REJECT_REASONS[2]).alias("non_product_code_rows"),
    ).withColumn(
        "removed_rows",
        F.col("missing_customer_rows") + F.col("bad_quantity_rows") + F.col("non_product_code_rows"),
    ).withColumn("final_rows", F.col("original_rows") - F.col("removed_rows"))


def quality_report(lines: DataFrame) -> DataFrame:
    """Line count, null customers, null codes and non-positive quantities."""
    return lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("CustomerID").isNull()).alias("missing_customer"),
        F.count_if(F.col("StockCode").isNull()).alias("missing_stock_code"),
        F.count_if(F.col("Quantity") <= 0).alias("invalid_quantity"),
    )


def is_problem_line() -> Column:
    return (
        F.col("CustomerID").isNull()
        | F.col("StockCode").isNull()
        | F.coalesce(F.col("Quantity") <= 0, F.lit(False))
    )


def problem_rows(lines: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` unchanged lines that break a quality rule, for inspection."""
    return lines.where(is_problem_line()).select(*LINE_COLUMNS).limit(n)


# The clean-data rules, in the order they are checked.
CLEAN_RULES = (
    (1, "customer_id_missing"),
    (2, "quantity_not_positive"),
    (3, "stock_code_missing"),
)


class CleanDataError(ValueError):
    """Raised in strict mode when a clean-data rule has violations."""


def validate_clean(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Violations per clean-data rule with pass or fail, one row per rule.

    With ``strict`` the report is computed and the first failing rule, in rule
    order, raises :class:`CleanDataError`.
    """
    counts = lines.agg(
        F.count_if(F.col("CustomerID").isNull()).alias("r1"),
        F.count_if(F.col("Quantity") <= 0).alias("r2"),
        F.count_if(F.col("StockCode").isNull()).alias("r3"),
    )
    stack = ", ".join(f"{order}, '{name}', r{order}" for order, name in CLEAN_RULES)
    report = counts.selectExpr(
        f"stack({len(CLEAN_RULES)}, {stack}) as (rule_order, rule, violations)"
    ).select(
        F.col("rule_order").cast("int"),
        "rule",
        F.col("violations").cast("bigint"),
        (F.col("violations") == 0).alias("passed"),
    )
    if strict:
        for row in report.orderBy("rule_order").collect():
            if not row["passed"]:
                raise CleanDataError(f"rule {row['rule']} failed with {row['violations']} violations")
    return report


def distinct_products(lines: DataFrame) -> DataFrame:
    """Distinct (StockCode, Description) pairs, null description named 'Unknown'."""
    return lines.select(
        "StockCode", F.coalesce(F.col("Description"), F.lit("Unknown")).alias("Description")
    ).distinct()

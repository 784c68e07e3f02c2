"""Per-customer behaviour features, the training set and its reports.

Features are aggregated in two steps, first per (customer, invoice) and then per
customer, so a customer with a very large share of lines is spread over many
tasks and no distinct-count expansion is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.ids import canonical_text_id
from basketflow.functions.ranking import global_row_number
from basketflow.functions.timefn import elapsed_days

FEATURE_COLUMNS = [
    "TotalPurchases", "AvgBasketSize", "CancellationRate",
    "LastPurchaseDays", "TotalSpent", "AbandonmentRate",
]
MODEL_FEATURES = ["TotalPurchases", "AvgBasketSize", "CancellationRate", "LastPurchaseDays", "TotalSpent"]
TARGET_THRESHOLD = 0.5
BASKET_CLIP = (0, 100)


def clip(col: Column | str, low: float, high: float) -> Column:
    """Clamp into [low, high]; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)


def invoice_partials(labelled: DataFrame) -> DataFrame:
    """Additive per-(customer, invoice) sums that the customer features are made of."""
    low, high = BASKET_CLIP
    return labelled.groupBy("CustomerID", "InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(clip("Quantity", low, high)).alias("clipped_qty"),
        F.count_if("IsCancelled").alias("cancelled"),
        F.max("InvoiceDate").alias("last_time"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).cast("decimal(38,2)").alias("spent"),
        F.count_if("Abandoned").alias("abandoned"),
        F.count(F.col("Quantity")).alias("qty_lines"),
    )


def customer_partials(invoices: DataFrame) -> DataFrame:
    """Per-customer additive state: the features before dividing and dating."""
    return invoices.groupBy("CustomerID").agg(
        F.count("InvoiceNo").alias("invoices"),
        F.sum("lines").alias("lines"),
        F.sum("clipped_qty").alias("clipped_qty"),
        F.sum("qty_lines").alias("qty_lines"),
        F.sum("cancelled").alias("cancelled"),
        F.max("last_time").alias("last_time"),
        F.sum("spent").cast("decimal(38,2)").alias("spent"),
        F.sum("abandoned").alias("abandoned"),
    )


def features_from_partials(partials: DataFrame, as_of: Column) -> DataFrame:
    """Divide and date the per-customer sums into the six features."""
    return partials.select(
        "CustomerID",
        F.col("invoices").cast("bigint").alias("TotalPurchases"),
        (F.col("clipped_qty") / F.col("qty_lines")).cast("double").alias("AvgBasketSize"),
        (F.col("cancelled") / F.col("lines")).cast("double").alias("CancellationRate"),
        elapsed_days(F.col("last_time"), as_of).alias("LastPurchaseDays"),
        F.coalesce(F.col("spent"), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("TotalSpent"),
        (F.col("abandoned") / F.col("lines")).cast("double").alias("AbandonmentRate"),
    )


def default_as_of(labelled: DataFrame) -> DataFrame:
    """One row ``as_of``: the latest time among the labelled lines (all have a customer)."""
    return labelled.agg(F.max("InvoiceDate").alias("as_of"))


def user_features(labelled: DataFrame, as_of=None) -> DataFrame:
    """The six behaviour features per customer from labelled lines.

    ``as_of`` is a timestamp literal, a one-row table with such a column, or None for the latest time of
    ``labelled``. A table from the unlabelled lines saves labelling them a second time.
    """
    partials = customer_partials(invoice_partials(labelled))
    if as_of is None:
        as_of = default_as_of(labelled)
    if isinstance(as_of, DataFrame):
        dated = partials.crossJoin(F.broadcast(as_of.toDF("as_of")))
        return features_from_partials(dated, F.col("as_of"))
    return features_from_partials(partials, F.lit(as_of).cast("timestamp_ntz"))


def training_set(features: DataFrame, threshold: float = TARGET_THRESHOLD) -> DataFrame:
    """Five model features and Target = AbandonmentRate > threshold, per customer."""
    return features.select(
        "CustomerID",
        "TotalPurchases",
        "AvgBasketSize",
        "CancellationRate",
        "LastPurchaseDays",
        F.col("TotalSpent").cast("double").alias("TotalSpent"),
        (F.col("AbandonmentRate") > threshold).cast("int").alias("Target"),
    )


def class_balance(training: DataFrame) -> DataFrame:
    """Rows, positives, positive share and the majority-class rate."""
    return training.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Target") == 1).alias("positives"),
    ).withColumn(
        "positive_pct", F.when(F.col("rows") > 0, F.col("positives") * 100.0 / F.col("rows"))
    ).withColumn(
        "majority_pct", F.greatest(F.col("positive_pct"), 100.0 - F.col("positive_pct"))
    )


def sample_abandoners(features: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with AbandonmentRate > 0 and the smallest ids (a report sample)."""
    return features.where(F.col("AbandonmentRate") > 0).orderBy("CustomerID").limit(n)


def customer_feature_lookup(lines: DataFrame, customer_id) -> DataFrame:
    """One customer's feature row from that customer's lines and the latest date of all; the id may be text or a number."""
    if isinstance(customer_id, float):
        customer_id = int(customer_id) if customer_id == customer_id else None
    wanted = canonical_text_id(F.lit(None if customer_id is None else str(customer_id)).cast("string"))
    latest = lines.where(F.col("CustomerID").isNotNull()).agg(F.max("InvoiceDate").alias("as_of"))
    return features_from_state(customer_state(lines.where(F.col("CustomerID") == wanted)), latest=latest)


def abandoners_value(features: DataFrame, threshold: float = TARGET_THRESHOLD) -> DataFrame:
    """Customers with Target = 1, ranked by net spend (ties by id), with what they are worth."""
    ranked = features.where(F.col("AbandonmentRate") > threshold).select(
        "CustomerID", "AbandonmentRate", "TotalSpent", "TotalPurchases", "LastPurchaseDays"
    )
    numbered = global_row_number(ranked, [F.col("TotalSpent").desc(), F.col("CustomerID").asc()])
    return numbered.select(
        "rank", "CustomerID", "AbandonmentRate", "TotalSpent", "TotalPurchases", "LastPurchaseDays"
    )


def split_name(test_size: float = 0.2, seed: int = 42) -> Column:
    """'train' or 'test' from a hash of (seed, CustomerID): repeatable anywhere."""
    bucket = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("CustomerID"))), 1, 8), 16, 10)
    u = bucket.cast("double") / F.lit(float(16 ** 8))
    return F.when(u < test_size, F.lit("test")).otherwise(F.lit("train"))


def split_training_set(training: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Which customers are for training and which for testing."""
    return training.select("CustomerID", split_name(test_size, seed).alias("split"))


def classification_metrics(scored: DataFrame, predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    """Confusion counts, accuracy and positive-class precision, recall and F1."""
    p, a = F.col(predicted) == 1, F.col(actual) == 1
    counts = scored.agg(
        F.count_if(p & a).alias("tp"),
        F.count_if(p & ~a).alias("fp"),
        F.count_if(~p & a).alias("fn"),
        F.count_if(~p & ~a).alias("tn"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num / den).otherwise(F.lit(0.0)).cast("double")

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    out = counts.withColumns({
        "accuracy": ratio(tp + tn, tp + fp + fn + tn),
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
    })
    return out.withColumn(
        "f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


#: Columns of :func:`visits`.
VISITS_SCHEMA = (
    "CustomerID string, InvoiceDate timestamp_ntz, InvoiceNo string, lines bigint, clipped_qty bigint, qty_lines bigint, cancelled bigint, "
    "spent decimal(38,2), last_valid timestamp_ntz, _least bigint, _greatest bigint"
)


def visits(lines: DataFrame) -> DataFrame:
    """Lines with a customer and a time, summed up by customer, time and invoice: all that :func:`customer_state` needs of them."""
    from basketflow.operators.quality import is_cancelled, is_valid_purchase
    from basketflow.operators.sessions import bought_code, customer_lines

    return customer_lines(lines).groupBy("CustomerID", "InvoiceDate", "InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(clip("Quantity", *BASKET_CLIP)).alias("clipped_qty"),
        F.count(F.col("Quantity")).alias("qty_lines"),
        F.count_if(is_cancelled()).alias("cancelled"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).cast("decimal(38,2)").alias("spent"),
        F.max(F.when(is_valid_purchase(), F.col("InvoiceDate"))).alias("last_valid"),
        F.min(bought_code()).alias("_least"), F.max(bought_code()).alias("_greatest"),
    )


def customer_state(lines: DataFrame) -> DataFrame:
    """Per-customer sums that do not depend on the data's latest date.

    From them, :func:`features_from_state` gives the six features for any latest
    date; a customer's state changes only when that customer's lines change.
    """
    return state_from_visits(visits(lines))


def state_from_visits(seen: DataFrame) -> DataFrame:
    """:func:`customer_state` from :func:`visits`; those of several batches of lines may stand side by side."""
    from basketflow.operators.sessions import completed_sessions, session_times

    times = session_times(seen).select("CustomerID", "InvoiceDate", "SessionID")
    labelled = seen.join(times, ["CustomerID", "InvoiceDate"])
    done = completed_sessions(labelled).withColumn("_completed", F.lit(True))
    per_invoice = labelled.join(done, ["CustomerID", "SessionID"], "left").groupBy("CustomerID", "InvoiceNo").agg(
        *[F.sum(c).alias(c) for c in ("lines", "clipped_qty", "qty_lines", "cancelled", "spent")],
        F.max("InvoiceDate").alias("last_time"),
        F.max("last_valid").alias("last_valid"),
        F.sum(F.when(F.col("_completed"), 0).otherwise(F.col("lines"))).alias("incomplete"),
    )
    return per_invoice.groupBy("CustomerID").agg(
        F.count("InvoiceNo").alias("invoices"),
        F.sum("lines").alias("lines"),
        F.sum("clipped_qty").alias("clipped_qty"),
        F.sum("qty_lines").alias("qty_lines"),
        F.sum("cancelled").alias("cancelled"),
        F.max("last_time").alias("last_time"),
        F.max("last_valid").alias("last_valid"),
        F.sum("spent").cast("decimal(38,2)").alias("spent"),
        F.sum("incomplete").alias("incomplete"),
    )


def features_from_state(state: DataFrame, inactive_days: int = 60, latest: DataFrame | None = None) -> DataFrame:
    """The six features from customer state, dated at the one row ``as_of`` of ``latest``, else at the state's latest time."""
    if latest is None:
        latest = state.agg(F.max("last_time").alias("as_of"))
    dated = state.crossJoin(F.broadcast(latest))
    inactive = F.coalesce(elapsed_days(F.col("last_valid"), F.col("as_of")) > inactive_days, F.lit(False))
    dated = dated.withColumn("abandoned", F.when(inactive, F.col("lines")).otherwise(F.col("incomplete")))
    return features_from_partials(dated, F.col("as_of"))

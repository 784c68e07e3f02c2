"""Contextual bandit for discount tiers.

State is kept per customer: A = I + Σ x xᵀ and b = Σ purchased · x over the
customer's outcomes, where x is the five-number context. The score is the upper
confidence bound ucb = (A⁻¹b)·x + alpha·sqrt(xᵀA⁻¹x); the discount tier follows
from fixed thresholds. The offered discount itself is not part of the state.

All state updates are sums, so they aggregate map-side, commute, and merge by
addition: state(batch1 ∪ batch2) = A1 + A2 - I, b1 + b2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.linalg import cholesky_quadratic_forms

DIM = 5
ALPHA = 1.0
# Discount tiers: ucb below 0.3 → 0 %, below 0.7 → 5 %, otherwise 10 %.
TIER_THRESHOLDS = (0.3, 0.7)
TIERS = (0, 5, 10)
CONTEXT_FEATURES = ["TotalPurchases", "AvgBasketSize", "CancellationRate", "LastPurchaseDays", "AbandonmentRate"]
X = [f"x{i + 1}" for i in range(DIM)]
_MAX = 1.7976931348623157e308


def _finite(c: Column) -> Column:
    # NaN sorts above every number in Spark, so this excludes NaN, ±inf and null.
    return c.between(-_MAX, _MAX)


def context_columns(tp: Column, basket: Column, cancel: Column, days: Column, abandon: Column) -> list[Column]:
    """x = [TotalPurchases/100, AvgBasketSize/50, CancellationRate, ln(LastPurchaseDays+1), AbandonmentRate]."""
    return [
        (tp.cast("double") / 100.0).alias("x1"),
        (basket.cast("double") / 50.0).alias("x2"),
        cancel.cast("double").alias("x3"),
        F.log1p(days.cast("double")).alias("x4"),
        abandon.cast("double").alias("x5"),
    ]


def valid_outcomes(feedback: DataFrame) -> DataFrame:
    """Outcomes with a customer, five finite features and non-negative days; one per feedback_id."""
    cond = F.col("CustomerID").isNotNull()
    for c in CONTEXT_FEATURES:
        cond = cond & _finite(F.col(c))
    cond = cond & (F.col("LastPurchaseDays") >= 0)
    return (
        feedback.withColumn("CustomerID", F.trim("CustomerID"))
        .where(cond)
        .dropDuplicates(["feedback_id"])
    )


def bandit_context(feedback: DataFrame) -> DataFrame:
    """One row per valid outcome with its context vector x1..x5."""
    v = valid_outcomes(feedback)
    return v.select(
        "feedback_id", "CustomerID", "purchased",
        *context_columns(*(F.col(c) for c in CONTEXT_FEATURES)),
    )


def _outer_terms(prefix: str = "") -> dict[str, Column]:
    """x_i x_j (j <= i) and purchased·x_i per outcome, to be summed."""
    terms = {}
    for i in range(DIM):
        for j in range(i + 1):
            terms[f"{prefix}s{i}{j}"] = F.col(X[i]) * F.col(X[j])
    for i in range(DIM):
        terms[f"{prefix}r{i}"] = F.col("purchased").cast("double") * F.col(X[i])
    return terms


SUM_COLUMNS = [f"s{i}{j}" for i in range(DIM) for j in range(i + 1)] + [f"r{i}" for i in range(DIM)]


def outcome_sums(contexts: DataFrame) -> DataFrame:
    """Per customer: n and the 15 + 5 sums (lower triangle of Σ x xᵀ and Σ purchased · x)."""
    terms = contexts.select("CustomerID", *[e.alias(k) for k, e in _outer_terms().items()])
    return terms.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in SUM_COLUMNS]
    )


def state_from_sums(sums: DataFrame) -> DataFrame:
    """Arrays A (25 values row-major, identity added once) and b (5 values)."""
    entries = []
    for i in range(DIM):
        for j in range(DIM):
            s = F.col(f"s{max(i, j)}{min(i, j)}")
            entries.append(s + F.lit(1.0) if i == j else s)
    return sums.select(
        "CustomerID", F.col("n").cast("bigint").alias("n"),
        F.array(*entries).alias("A"), F.array(*[F.col(f"r{i}") for i in range(DIM)]).alias("b"),
    )


def sums_from_state(state: DataFrame) -> DataFrame:
    """Inverse of :func:`state_from_sums`: identity removed, lower triangle kept."""
    cols = [F.col("CustomerID"), F.col("n")]
    for i in range(DIM):
        for j in range(i + 1):
            v = F.col("A")[i * DIM + j]
            cols.append((v - 1.0 if i == j else v).alias(f"s{i}{j}"))
    cols += [F.col("b")[i].alias(f"r{i}") for i in range(DIM)]
    return state.select(*cols)


def update_bandit(feedback: DataFrame) -> DataFrame:
    """Replay all valid outcomes into per-customer state (n, A, b)."""
    return state_from_sums(outcome_sums(bandit_context(feedback)))


def add_outcomes(state: DataFrame, applied: DataFrame, feedback: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert new outcomes into ``state``; returns the new state, and CustomerID and feedback_id of what was added.

    ``applied`` holds the feedback_ids already in the state; outcomes with such
    an id are skipped, so applying a batch twice changes nothing.
    """
    fresh = bandit_context(feedback).join(applied.select("feedback_id"), "feedback_id", "left_anti")
    delta = outcome_sums(fresh)
    old = sums_from_state(state)
    joined = old.alias("o").join(delta.alias("d"), "CustomerID", "full_outer")
    cols = [F.col("CustomerID"), (F.coalesce(F.col("o.n"), F.lit(0)) + F.coalesce(F.col("d.n"), F.lit(0))).alias("n")]
    cols += [
        (F.coalesce(F.col(f"o.{c}"), F.lit(0.0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0.0))).alias(c)
        for c in SUM_COLUMNS
    ]
    return state_from_sums(joined.select(*cols)), fresh.select("CustomerID", "feedback_id")


def merge_state(state: DataFrame, applied: DataFrame, feedback: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`add_outcomes` that returns all applied ids, old and new, with the new state."""
    new_state, fresh = add_outcomes(state, applied, feedback)
    return new_state, applied.select("feedback_id").unionByName(fresh.select("feedback_id"))


def empty_applied(spark) -> DataFrame:
    return spark.createDataFrame([], "feedback_id bigint")


def ucb_from_matrix(df: DataFrame, a_entry, b_entry, alpha: float = ALPHA) -> DataFrame:
    """Add expected, bonus and ucb given functions naming A[i][j] and b[i] as columns."""
    staged = {}
    for i in range(DIM):
        for j in range(i + 1):
            staged[f"_a{i}{j}"] = a_entry(i, j)
        staged[f"_b{i}"] = b_entry(i)
    df = df.withColumns(staged)
    a = [[f"_a{max(i, j)}{min(i, j)}" for j in range(DIM)] for i in range(DIM)]
    df = cholesky_quadratic_forms(df, a, X, [f"_b{i}" for i in range(DIM)])
    names = list(staged)
    df = df.withColumns({
        "expected": F.col("_ch_bax"),
        "bonus": F.lit(alpha) * F.sqrt(F.col("_ch_xax")),
    }).withColumn("ucb", F.col("expected") + F.col("bonus"))
    return df.drop(*names, "_ch_xax", "_ch_bax")


def ucb_with_state(contexts: DataFrame, state: DataFrame, key: str = "CustomerID", alpha: float = ALPHA) -> DataFrame:
    """Join contexts (x1..x5) to state; customers without state use A = I, b = 0."""
    joined = contexts.join(state.select(F.col("CustomerID").alias(key), "A", "b"), key, "left")

    def a_entry(i, j):
        return F.coalesce(F.col("A")[i * DIM + j], F.lit(1.0 if i == j else 0.0))

    def b_entry(i):
        return F.coalesce(F.col("b")[i], F.lit(0.0))

    return ucb_from_matrix(joined, a_entry, b_entry, alpha).drop("A", "b")


def discount_tier(ucb: Column, thresholds: tuple[float, float] = TIER_THRESHOLDS, tiers: tuple[int, int, int] = TIERS) -> Column:
    low, high = thresholds
    return F.when(ucb < low, F.lit(tiers[0])).when(ucb < high, F.lit(tiers[1])).otherwise(F.lit(tiers[2])).cast("int")


def with_earlier_outcomes(rows: DataFrame, *order: str, bucket: str = "month") -> DataFrame:
    """Add the sums of :func:`outcome_sums` over the customer's rows before each, in ``order``, as ``_q<name>``.

    ``order`` starts with a timestamp. Rows without a context (x1..x5 null) add nothing. Prefix sums
    are computed within (customer, time bucket) windows and offset by the totals
    of earlier buckets, so a customer with many outcomes is split across tasks.
    """
    ctx = rows.withColumn("_bucket", F.date_trunc(bucket, F.col(order[0])))
    ctx = ctx.withColumns(_outer_terms()).withColumn("_one", F.col(X[0]).isNotNull().cast("int"))
    vals = ["_one", *SUM_COLUMNS]
    within = Window.partitionBy("CustomerID", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ctx = ctx.withColumns({f"_p{c}": F.coalesce(F.sum(c).over(within), F.lit(0)) for c in vals})
    totals = ctx.groupBy("CustomerID", "_bucket").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"_t{c}") for c in vals])
    earlier = Window.partitionBy("CustomerID").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "CustomerID", "_bucket", *[F.coalesce(F.sum(f"_t{c}").over(earlier), F.lit(0)).alias(f"_o{c}") for c in vals]
    )
    return ctx.join(offsets, ["CustomerID", "_bucket"]).withColumns({f"_q{c}": F.col(f"_p{c}") + F.col(f"_o{c}") for c in vals})


def ucb_from_earlier(rows: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Score the context of each row with the sums that :func:`with_earlier_outcomes` added."""
    def a_entry(i, j):
        s = F.col(f"_qs{max(i, j)}{min(i, j)}")
        return s + F.lit(1.0) if i == j else s

    return ucb_from_matrix(rows, a_entry, lambda i: F.col(f"_qr{i}"), alpha)


def decision_replay(feedback: DataFrame, alpha: float = ALPHA, bucket: str = "month", kept: tuple[str, ...] = ()) -> DataFrame:
    """For each valid outcome, the ucb and tier from that customer's earlier outcomes only, and its columns ``kept``.

    Outcomes are ordered by (event_time, feedback_id) per customer.
    """
    ctx = valid_outcomes(feedback).select(
        "feedback_id", "CustomerID", "purchased", "given_discount", "event_time",
        *context_columns(*(F.col(c) for c in CONTEXT_FEATURES)),
    )
    scored = ucb_from_earlier(with_earlier_outcomes(ctx, "event_time", "feedback_id", bucket=bucket), alpha)
    return scored.select(
        "feedback_id", "CustomerID", F.col("_q_one").cast("bigint").alias("prior_outcomes"),
        "ucb", discount_tier(F.col("ucb")).alias("recommended_discount"), "given_discount", *kept,
    )


def context_sql(tp: str, basket: str, cancel: str, days: str, abandon: str) -> str:
    """The same context in SQL text, for statements over the input tables."""
    return (
        f"{tp} / 100.0 AS x1, {basket} / 50.0 AS x2, {cancel} AS x3, ln({days} + 1) AS x4, {abandon} AS x5"
    )


def cholesky_ucb_sql(a: list[list[str]], x: list[str], b: list[str], alpha: float = ALPHA) -> list[str]:
    """SELECT-list stages computing ucb in SQL with the same Cholesky arithmetic.

    Returns one projection list per stage; each stage refers to the previous one.
    """
    stages = []
    n = len(x)
    lname = lambda i, j: f"l{i}{j}"
    for j in range(n):
        parts = []
        diag = a[j][j] + "".join(f" - {lname(j, k)} * {lname(j, k)}" for k in range(j))
        parts.append(f"sqrt({diag}) AS {lname(j, j)}")
        stages.append(parts)
        offs = []
        for i in range(j + 1, n):
            expr = a[i][j] + "".join(f" - {lname(i, k)} * {lname(j, k)}" for k in range(j))
            offs.append(f"({expr}) / {lname(j, j)} AS {lname(i, j)}")
        if offs:
            stages.append(offs)
    for vec, tag in ((x, "z"), (b, "w")):
        for i in range(n):
            expr = vec[i] + "".join(f" - {lname(i, k)} * {tag}{k}" for k in range(i))
            stages.append([f"({expr}) / {lname(i, i)} AS {tag}{i}"])
    zz = " + ".join(f"z{i} * z{i}" for i in range(n))
    wz = " + ".join(f"w{i} * z{i}" for i in range(n))
    stages.append([f"({wz}) AS expected", f"{alpha} * sqrt({zz}) AS bonus"])
    return stages


def staged_sql(base: str, stages: list[list[str]]) -> str:
    """Nest projection stages over ``base`` (each stage keeps all earlier columns)."""
    sql = base
    for i, stage in enumerate(stages):
        sql = f"SELECT *, {', '.join(stage)} FROM ({sql}) AS t{i}"
    return sql


def tier_sql(ucb: str) -> str:
    low, high = TIER_THRESHOLDS
    return f"CAST(CASE WHEN {ucb} < {low} THEN {TIERS[0]} WHEN {ucb} < {high} THEN {TIERS[1]} ELSE {TIERS[2]} END AS INTEGER)"


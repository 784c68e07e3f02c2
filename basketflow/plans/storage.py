"""Whole-pipeline jobs: preparation, training and publishing, and incremental features."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.timefn import utc_time
from basketflow.operators import abandonment, bandit, embeddings, features
from basketflow.plans import lines as line_jobs
from basketflow.plans import discounts, models, recommendations
from basketflow.session import scratch_path, side_by_side
from basketflow.sources import ingest, registry, sinks, tables
from basketflow.sources.customer_store import CustomerStore

# Lines before this time form the first batch of the incremental feature job.
FEATURE_CUT = dt.datetime(2025, 6, 1)
OUTPUT_SCHEMA = "output string, rows bigint"


def prepare(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Both extracts → labelled lines, features, training set (CSV) and embeddings.

    Outputs go to ``out``; the run's manifest is written only after every output
    exists, so a failed run is never reported as done.
    """
    unified = ingest.ingest(spark, root, line_jobs.EXTRACTS)
    labelled = abandonment.detect_abandonment(unified)
    labelled_path = os.path.join(out, "labelled_lines")
    sinks.write_parquet(labelled.orderBy("CustomerID", "InvoiceDate"), labelled_path)
    labelled = spark.read.parquet(labelled_path)
    feats = sinks.materialize(spark, features.user_features(labelled), os.path.join(out, "user_features"))
    training = features.training_set(feats)
    sinks.write_csv(training, os.path.join(out, "training_set"))
    products = labelled.groupBy("StockCode").agg(
        F.max(F.coalesce(F.col("Description"), F.lit("Unknown"))).alias("Description")
    )
    vectors = sinks.materialize(spark, embeddings.embed_descriptions(products), os.path.join(out, "product_embeddings"))
    counts = [
        ("labelled_lines", labelled.count()),
        ("user_features", feats.count()),
        ("training_set", training.count()),
        ("product_embeddings", vectors.count()),
    ]
    manifest = spark.createDataFrame(counts, OUTPUT_SCHEMA)
    sinks.write_parquet(manifest, os.path.join(out, "_manifest"))
    return spark.read.parquet(os.path.join(out, "_manifest"))


def prepare_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole preparation job; returns one row per written output with its row count."""
    return prepare(spark, root, out or scratch_path(spark, "prepared"))


def embed_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Vector of each product's current catalog description, written as a table."""
    current = recommendations.descriptions(spark, root)
    return sinks.materialize(spark, embeddings.embed_descriptions(current), out or scratch_path(spark, "embeddings"))


def train_and_publish(spark: SparkSession, root: str, registry_root: str) -> str:
    """Fit classifier, recommender and bandit state; publish them as one version.

    Everything is fitted into a staging folder first; the publish (and its
    manifest) happens only when all three succeeded.
    """
    staging = os.path.join(registry_root, "staging", registry.new_version())
    (feats, trained), recommender = side_by_side(
        spark,
        lambda: models.fit_with_features(spark, root, staging),
        lambda: recommendations.fit_recommender(spark, root, os.path.join(staging, "recommender")),
    )
    state = bandit.update_bandit(tables.discount_feedback(spark, root))
    artefacts = {
        "user_factors": recommender.table("user_factors"),
        "item_factors": recommender.table("item_factors"),
        "popular_items": recommender.table("popular_items"),
        "bandit_state": state,
    }
    savers = {"classifier": trained.model.save, "classifier_metrics": trained.metrics.write.parquet, "user_features": feats.write.parquet}
    return registry.publish(spark, registry_root, artefacts, savers)


def train_all_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit and publish all models together; one row per published table."""
    registry_root = out or scratch_path(spark, "model_registry")
    version = train_and_publish(spark, root, registry_root)
    manifest = registry.latest_manifest(spark, registry_root)
    return manifest.where(F.col("version") == version).select(
        "artefact", F.col("rows").cast("bigint").alias("rows")
    )


def publish_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the model set and read back the newest complete snapshot."""
    registry_root = out or scratch_path(spark, "model_registry")
    train_and_publish(spark, root, registry_root)
    return registry.latest_manifest(spark, registry_root)


class FeatureStore:
    """Customer features kept current by merging batches of lines.

    It keeps every customer's visits (lines summed up by time and invoice) and sums that do not depend on the latest
    date. A merge works out the sums of only the customers its batch touches, from all their visits, so sessions that
    span batches come out as if never split.
    """

    def __init__(self, spark: SparkSession, folder: str):
        sums = (
            "CustomerID string, invoices bigint, lines bigint, clipped_qty bigint, qty_lines bigint, cancelled bigint, "
            "last_time timestamp_ntz, last_valid timestamp_ntz, spent decimal(38,2), incomplete bigint"
        )
        self.store = CustomerStore(spark, folder, features.VISITS_SCHEMA, sums)

    def merge(self, batch: DataFrame, batch_id: int | str) -> None:
        """Add a batch of lines; one that was merged before, by whichever store object, changes nothing."""
        if str(batch_id) in self.store.steps():
            return
        spark = self.store.spark
        self.store.merge(sinks.materialize(spark, features.visits(batch), scratch_path(spark, "visits")), self._add_visits, str(batch_id))

    @staticmethod
    def _add_visits(state: DataFrame, known: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        touched = batch.select("CustomerID").distinct()
        fresh = features.state_from_visits(known.join(touched, "CustomerID", "left_semi").unionByName(batch))
        return state.join(touched, "CustomerID", "left_anti").unionByName(fresh.select(*state.columns)), batch

    def features(self) -> DataFrame:
        return features.features_from_state(self.store.state())


def incremental_user_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Features from lines before the cut, then the later lines merged in by customer."""
    lines = tables.invoice_lines(spark, root)
    first = lines.where(F.col("InvoiceDate") < F.lit(FEATURE_CUT).cast("timestamp_ntz"))
    second = lines.where(~F.coalesce(F.col("InvoiceDate") < F.lit(FEATURE_CUT).cast("timestamp_ntz"), F.lit(False)))
    store = FeatureStore(spark, out or scratch_path(spark, "feature_store"))
    store.merge(first, 1)
    store.merge(second, 2)
    store.merge(second, 2)
    return store.features()


# ---------------------------------------------------------------- recurring discount run
def refresh_discounts(spark: SparkSession, folder: str, lines: DataFrame, feedback: DataFrame, batch_id: str) -> None:
    """One recurring run: reopen the stored features and bandit state and merge a batch into both.

    It knows of earlier runs only what they stored. A run that is repeated, or that goes on after one that stopped between
    the two merges, adds only what is missing.
    """
    FeatureStore(spark, f"{folder}/features").merge(lines, batch_id)
    discounts.BanditStateStore(spark, f"{folder}/bandit").merge(feedback, batch_id)


def stored_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's discount from the stored tables alone."""
    return discounts.BanditStateStore(spark, f"{folder}/bandit").discounts(FeatureStore(spark, f"{folder}/features").features())


def refresh_stored_discounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each quarter's lines and outcomes merged by a run of its own, then every customer's discount.

    Lines without a date belong to the first quarter. The second quarter's run is done twice, as after a failure.
    """
    folder = out or scratch_path(spark, "stored_discounts")
    lines, feedback = tables.invoice_lines(spark, root), tables.discount_feedback(spark, root)
    parts = [(lines, F.trunc("InvoiceDate", "quarter")), (feedback, F.trunc(utc_time("event_time"), "quarter"))]
    found = reduce(DataFrame.union, [df.select(quarter.alias("quarter")) for df, quarter in parts]).where("quarter is not null").distinct()
    quarters = sorted(r[0] for r in found.collect())  # one value for each quarter of the history
    for at in [*quarters[:2], *quarters[1:]]:
        batch = [df.where(F.coalesce(quarter, F.lit(quarters[0])) == F.lit(at)) for df, quarter in parts]
        refresh_discounts(spark, folder, *batch, batch_id=f"{at:%Y-%m}")
    return stored_discounts(spark, folder)

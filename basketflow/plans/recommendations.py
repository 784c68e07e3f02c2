"""Recommender jobs: interaction matrix, popularity, SVD factors and recommendations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import catalog, quality, recommend, requests
from basketflow.session import scratch_path
from basketflow.sources import registry, sinks, tables


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.clean_transactions(tables.invoice_lines(spark, root))


def descriptions(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_descriptions(catalog.clean_catalog(tables.product_catalog(spark, root)))


def interaction_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Summed clean quantity per customer and product: the matrix that is factorised."""
    return recommend.interaction_matrix(clean_lines(spark, root))


def product_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by clean line count, the fallback order."""
    return recommend.product_popularity(clean_lines(spark, root))


def popular_products(spark: SparkSession, root: str, n: int = recommend.TOP_N) -> DataFrame:
    """The list unknown users receive: top products by line count with descriptions."""
    return recommend.popular_products(clean_lines(spark, root), descriptions(spark, root), n)


def item_index(spark: SparkSession, root: str) -> DataFrame:
    """Matrix column of each product code, 0-based in code-point order."""
    return recommend.item_index(interaction_matrix(spark, root))


class RecommenderModel:
    """Fitted factors written as tables: singular values, item and user factors, popular list.

    With a ``version``, ``folder`` is a registry and the tables are those published there as that version.
    """

    def __init__(self, spark: SparkSession, folder: str, version: str | None = None):
        self.spark = spark
        self.folder = folder
        self.version = version

    def path(self, part: str) -> str:
        return registry.artefact_path(self.folder, part, self.version) if self.version else os.path.join(self.folder, part)

    def table(self, part: str) -> DataFrame:
        return self.spark.read.parquet(self.path(part))


def fit_factors(spark: SparkSession, clean: DataFrame, out: str, k: int = recommend.RANK) -> RecommenderModel:
    """Fit the rank-k SVD of clean lines and write the matrix and its factor tables."""
    model = RecommenderModel(spark, out)
    matrix = sinks.materialize(spark, recommend.interaction_matrix(clean), model.path("matrix"))
    sigma, v, items, _ = recommend.fit_svd(spark, matrix, k)
    sinks.write_parquet(recommend.singular_values(sigma, spark), model.path("singular_values"))
    sinks.write_parquet(recommend.item_factors(spark, items, v), model.path("item_factors"))
    items.unpersist()
    item_table = model.table("item_factors")
    sinks.write_parquet(recommend.user_factors(matrix, item_table), model.path("user_factors"))
    return model


def fit_recommender(spark: SparkSession, root: str, out: str | None = None, k: int = recommend.RANK) -> RecommenderModel:
    """Fit the rank-k SVD and write its factor tables and the popular list."""
    model = fit_factors(spark, clean_lines(spark, root), out or scratch_path(spark, "recommender"), k)
    sinks.write_parquet(popular_products(spark, root), model.path("popular_items"))
    return model


def train_recommender(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rank-50 truncated SVD of the quantity matrix; returns its singular values."""
    return fit_recommender(spark, root, out).table("singular_values")


def recommend_with_model(
    spark: SparkSession, root: str, model: RecommenderModel, n: int = recommend.TOP_N, users: DataFrame | None = None,
) -> DataFrame:
    """The ``n`` best products of every known customer, or only of those in ``users`` (CustomerID)."""
    factors = model.table("user_factors")
    return recommend.recommend(
        spark, factors if users is None else factors.join(users, "CustomerID", "left_semi"), model.table("item_factors"), descriptions(spark, root), n
    )


def recommend_products(spark: SparkSession, root: str, n: int = recommend.TOP_N) -> DataFrame:
    """Each known customer's five best products by rank-50 SVD score."""
    return recommend_with_model(spark, root, fit_recommender(spark, root), n)


def route(spark: SparkSession, root: str, matrix: DataFrame | None = None, requests_df: DataFrame | None = None) -> DataFrame:
    matrix = matrix if matrix is not None else interaction_matrix(spark, root)
    requests_df = requests_df if requests_df is not None else tables.offer_requests(spark, root)
    return requests.route_requests(requests_df, matrix.select("CustomerID"))


def recommendation_route(spark: SparkSession, root: str) -> DataFrame:
    """Per request: personal recommendations for known users, the popular list otherwise."""
    return route(spark, root)


def recommend_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Five recommendations per offer request, personal or popular."""
    model = fit_recommender(spark, root)
    routes = route(spark, root, model.table("matrix"))
    personal = recommend_with_model(spark, root, model)
    popular = model.table("popular_items")
    mine = routes.where(F.col("route") == requests.ROUTE_PERSONAL).join(
        personal.withColumnRenamed("CustomerID", "user_id"), "user_id"
    )
    # The popular list has at most five rows, so it is broadcast to the requests.
    others = routes.where(F.col("route") != requests.ROUTE_PERSONAL).crossJoin(
        F.broadcast(popular.select("rank", "StockCode", "description", "score", "recommendation_type"))
    )
    cols = ["request_id", "rank", "user_id", "StockCode", "description", "score", "recommendation_type"]
    return mine.select(*cols).unionByName(others.select(*cols))


# ---------------------------------------------------------------- SQL statements
_CLEAN = """
clean AS (
  SELECT * FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND Quantity > 0 AND StockCode IS NOT NULL
    AND regexp_full_match(StockCode, '[A-Za-z0-9]{5,6}')
),
matrix AS (
  SELECT CustomerID, StockCode, CAST(SUM(Quantity) AS BIGINT) AS quantity, CAST(COUNT(*) AS BIGINT) AS line_count
  FROM clean GROUP BY CustomerID, StockCode
),
popularity AS (
  SELECT StockCode, line_count,
         CAST(row_number() OVER (ORDER BY line_count DESC, StockCode) AS INTEGER) AS rank
  FROM (SELECT StockCode, CAST(COUNT(*) AS BIGINT) AS line_count FROM clean GROUP BY StockCode) AS c
)
"""

INTERACTION_MATRIX_SQL = "WITH" + _CLEAN + "SELECT * FROM matrix"

PRODUCT_POPULARITY_SQL = "WITH" + _CLEAN + "SELECT * FROM popularity"

ITEM_INDEX_SQL = "WITH" + _CLEAN + """
SELECT StockCode, CAST(row_number() OVER (ORDER BY StockCode) - 1 AS INTEGER) AS item_index
FROM (SELECT DISTINCT StockCode FROM matrix) AS d
"""

POPULAR_PRODUCTS_SQL = "WITH" + _CLEAN + """,
cat AS (
  SELECT nullif(trim(split_part(trim(StockCode), '.', 1)), '') AS StockCode, Description, updated_at
  FROM product_catalog
),
current AS (
  SELECT StockCode, arg_max(Description, (updated_at, Description)) AS Description
  FROM cat WHERE StockCode IS NOT NULL AND Description IS NOT NULL GROUP BY StockCode
)
SELECT p.rank, p.StockCode, coalesce(c.Description, 'Unknown') AS description, p.line_count,
       0.0::DOUBLE AS score, 'popular' AS recommendation_type
FROM popularity p LEFT JOIN current c USING (StockCode)
WHERE p.rank <= 5
"""

"""Product description embeddings.

Each distinct description is encoded once and joined back to its codes. The
default encoder is lexical: words and word pairs of the text are hashed into
384 buckets and the counts L2-normalised, all with Spark ML transformers. A
pretrained sentence encoder can be supplied as ``encoder`` — any function from
a DataFrame with a ``text`` column to one with an ``embedding`` array column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import HashingTF, NGram, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIM = 384


def hashing_encoder(texts: DataFrame, dim: int = DIM) -> DataFrame:
    """(text) → (text, embedding array<float>), deterministic and finite (empty text gives zeros)."""
    tokens = RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"\s+", toLowercase=True).transform(texts)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(tokens)
    terms = pairs.withColumn("_terms", F.concat("_words", "_pairs"))
    counts = HashingTF(numFeatures=dim, inputCol="_terms", outputCol="_tf").transform(terms)
    unit = Normalizer(p=2.0, inputCol="_tf", outputCol="_unit").transform(counts)
    return unit.select("text", vector_to_array("_unit", "float32").alias("embedding"))


def embed_descriptions(products: DataFrame, encoder: Callable[[DataFrame], DataFrame] = hashing_encoder) -> DataFrame:
    """(StockCode, Description) → (StockCode, embedding), each distinct text encoded once."""
    texts = products.select(F.col("Description").alias("text")).distinct()
    vectors = encoder(texts)
    return products.join(vectors, products["Description"] == vectors["text"]).select("StockCode", "embedding")

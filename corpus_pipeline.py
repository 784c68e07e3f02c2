"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before has kept, and the folder of the input
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import contamination, ngram_join, packing, repeated_text, toxicity
from basketflow.llm.tables import stored, with_given_ids, with_own_ids


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; rows may share an id or have none."""
    rows = with_own_ids(docs)
    first = ngram_join.near_duplicate_groups(rows).where("doc_id = component_id").select("doc_id")
    return with_given_ids(rows.join(first, "doc_id", "left_semi")).select(docs.columns)


def without_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long strings that an earlier document, or an earlier part of the same one, has too."""
    text = F.col("kept").cast("string")
    cut = repeated_text.remove_repeats(docs, whole_characters=True)
    return cut.withColumns({"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    rows = with_own_ids(docs)
    found = contamination.find_items(rows.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    # Judged first and stored: a filter on the judgement would search each text again for every clause.
    judged = stored(found.select("doc_id", "contaminated"), "judged")
    return with_given_ids(rows.join(judged.where("contaminated"), "doc_id", "left_anti")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 2,048."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated text", without_repeated_text),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Text-preparation jobs of (spark, data_dir): each applies one operator to a whole table and returns a row per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import (
    archive_check, contamination, hard_negatives, html_text, language_id, manifest, neighbours, ngram_join, packing, quality, repeated_text, toxicity, url_filter, warc,
)
from basketflow.llm.tables import with_given_ids, with_own_ids
from basketflow.session import scratch_path

#: Address rules of the page filter: verdict, host, path prefix.
PAGE_RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of ``documents`` placed in a training sequence of at most 2,048."""
    return packing.pack_documents(table(spark, data_dir, "documents"), with_ids=False)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of three quarters of the ids."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(language_id.for_learning())
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", (~language_id.for_learning()).alias("held_out"), "score", "predicted", "spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the ids."""
    docs = table(spark, data_dir, "documents")
    model = language_id.fit_languages(docs.where(language_id.for_learning()))
    judged = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", (~language_id.for_learning()).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` as WARC archives in the shared folder and report the records read back."""
    path = scratch_path(spark, "archives")
    warc.write_pages(table(spark, data_dir, "pages"), path)
    return warc.archived_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address and by the addresses that it redirects to."""
    judged = url_filter.judge_pages(table(spark, data_dir, "pages").select("page_id", "url", "html"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(table(spark, data_dir, "pages"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of ``embeddings``."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document under links of 90 % equal three-word shingles."""
    return ngram_join.near_duplicate_groups(table(spark, data_dir, "documents"), words=3, share=(9, 10))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in ``benchmark``, and which items."""
    docs = with_own_ids(table(spark, data_dir, "documents").select("doc_id", "text"))
    found = with_given_ids(contamination.find_items(docs, table(spark, data_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes left after cutting strings of 100 bytes that stand earlier."""
    cut = repeated_text.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, x: total + x["end"] - x["start"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether it still holds once half of the ids have lost their line breaks."""
    fields, text = ["doc_id", "source", "lang", "n_chars"], F.col("text")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    rows = table(spark, data_dir, "documents").select(
        "doc_id", "source", manifest.row_digest(*fields, text).alias("leaf"), manifest.row_digest(*fields, changed).alias("now")
    )
    proven = manifest.prove_rows(rows, digest="leaf", group="source", order="doc_id")
    folded = proven.withColumn("folded_root", manifest.fold(F.col("now"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def vector_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth row of ``embeddings``; every seventh row first moves on to the next of ten labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(table(spark, data_dir, "embeddings").withColumn("label", label))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of the ids."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fit_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archive_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the foreign archives in ``web_archives``, with what is wrong with it."""
    return archive_check.check_archives(table(spark, data_dir, "web_archives"))

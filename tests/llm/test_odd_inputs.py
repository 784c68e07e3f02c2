"""Empty tables, repeated rows, clashing column names and very long texts, all made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from basketflow.llm import contamination, jobs, language_id, neighbours, packing, repeated_text, url_filter, warc, words
from basketflow.session import scratch_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    schemas = {
        "documents": DOCUMENTS, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
        "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [
    jobs.near_duplicate_documents, jobs.contaminated_documents, jobs.vector_neighbours, jobs.packed_documents, jobs.page_texts, jobs.document_toxicity,
    jobs.documents_without_repeats, jobs.document_languages, jobs.archived_pages, jobs.page_verdicts, jobs.document_manifest, jobs.vector_hard_negatives,
    jobs.document_quality, corpus_pipeline.run,
], ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_repeated_vectors_count_once(spark):
    source = np.random.default_rng(1)
    rows = [(i, source.normal(size=4).tolist()) for i in range(60)]
    table = spark.createDataFrame(rows + [rows[0], rows[0], rows[7]], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, every=30, k=5).collect()
    vectors = np.array([v for _, v in rows])
    for query in (0, 30):
        order = np.argsort(np.linalg.norm(vectors - vectors[query], axis=1))[1:6]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == order.tolist()


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_endless_blanks_are_packed(spark, blank):
    from tokenizers import Tokenizer

    text = "a" + blank * 1_000_000 + "b"
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    assert [i for p in pieces for i in p.ids] == [*ids, 1]


def test_columns_named_like_intermediate_results_stay(spark):
    docs = spark.createDataFrame([(1, "one two three", "a", "b", "c")], "doc_id long, text string, found string, hits string, Words string")
    row = contamination.find_items(docs, spark.createDataFrame([(5, "two")], "item_id long, text string")).first()
    assert (row.found, row.hits, row.Words, row.n_words, row.n_hit, row["items"]) == ("a", "b", "c", 3, 1, ["5"])


def test_every_vocabulary_piece_has_a_slot():
    table = language_id.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert sorted(table.index[table.index >= 0]) == list(range(table.count))


def test_texts_longer_than_a_block(spark):
    """Passages stand across the edges of blocks; a word is longer than a block."""
    rng = random.Random(4)
    filler = lambda n: "".join(rng.choices("abcdefghijklmnop qrstuvwxyz", k=n))
    passage = filler(500)
    first = passage + filler(words.BLOCK - 700) + passage + filler(words.BLOCK - 500) + passage + filler(300)
    got = repeated_text.remove_repeats(spark.createDataFrame([(1, first), (2, passage[:99] + "!" + passage)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert got[0].kept.decode() == first[:500] + first[500:].replace(passage, "")
    assert got[1].kept.decode() == passage[:99] + "!"
    long = np.frombuffer(b"x" * (words.BLOCK + 10) + b" yz " + b"x" * (words.BLOCK + 10), np.uint8)
    starts, ends, hashes, _ = words.word_hashes(long, np.array([0, len(long)]), words.SPACE_SEPARATED)
    assert (ends - starts).tolist() == [words.BLOCK + 10, 2, words.BLOCK + 10] and hashes[0] == hashes[2] != hashes[1]


def test_registered_jobs_on_rows_with_known_results(spark, tmp_path):
    """Digests that the jobs derive, over two documents, a benchmark item and pages."""
    text = "".join(random.Random(8).choices("abcdefgh ", k=300))
    docs = [(1, text, "en", "a", 300), (2, "x" + text + "y", "en", None, 302), (None, "one two", "en", "a", 7)]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(7, "two"), (10, "One two")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    sha = lambda data: hashlib.sha256(data.encode()).hexdigest()
    cut = {r.doc_id: r for r in jobs.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert tuple(cut[2]) == (2, 302, 300, 1, sha("xy")) and tuple(cut[1]) == (1, 300, 0, 0, sha(text))
    found = {r.doc_id: r for r in jobs.contaminated_documents(spark, str(tmp_path)).collect()}
    assert tuple(found[None]) == (None, 2, 2, 2, sha("10,7"), True) and found[1][2:] == (0, 0, sha(""), False)
    pages = [(1, "http://example.com/en/x", "p" * 100), (2, "http://www.example.com/en/x", "p" * 100), (3, "http://a.net/fr/", "p"), (4, None, "p")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    judged = {r.page_id: (r.rule, r.verdict) for r in jobs.page_verdicts(spark, str(tmp_path)).collect()}
    assert judged == {1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow"), 3: ("net/fr/", "block"), 4: (None, "allow")}
    archived = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    assert archived == {1: (100, sha("p" * 100), "response", None), 2: (100, sha("p" * 100), "revisit", 1), 3: (1, sha("p"), "response", None), 4: (1, sha("p"), "response", None)}


def test_foreign_archives_without_records(spark):
    path = scratch_path(spark, "no_archives")
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_pages(none, jobs.PAGE_RULES).count() == 0

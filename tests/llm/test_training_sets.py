"""Manifest, hard negatives and text quality against plain Python versions over rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import hard_negatives, manifest, quality


def joined_hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined_hash(levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def steps_up(levels, i):
    steps = []
    for level in levels[:-1]:
        first = i - i % 3
        steps.append(("".join(level[first:i]), "".join(level[i + 1 : first + 3])))
        i //= 3
    return steps


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 85, None: 1, "É": 3, "": 27, "b": 28}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i, group, f"{group} {i}", "extra") for group, n in sizes.items() for i in range(n, 0, -1)]
    table = spark.createDataFrame(rows, "id long, kind string, text string, root string").repartition(4)
    table = table.withColumn("mine", manifest.row_digest("id", "kind", "text"))
    got = manifest.prove_rows(table, digest="mine", group="kind", order="id").withColumn("folded", manifest.fold(F.col("mine"), F.col("proof"))).collect()
    mark = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree_levels([joined_hash(map(mark, (i, g, f"{g} {i}"))) for i in range(1, sizes[g] + 1)]) for g in groups}
    top = tree_levels([trees[g][-1][0] for g in groups])
    assert len(got) == len(rows)
    for r in got:
        assert r.mine == trees[r.kind][0][r.id - 1]
        assert (r.subroot, r.root, r.folded) == (trees[r.kind][-1][0], top[-1][0], top[-1][0])
        assert [tuple(s) for s in r.proof] == steps_up(trees[r.kind], r.id - 1) + steps_up(top, groups.index(r.kind))


def test_repeated_rows_and_rows_without_an_id_are_proven(spark):
    rows = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, "b"), (1, "c")], "id long, text string").withColumn("mine", manifest.row_digest("id", "text"))
    got = manifest.prove_rows(rows, digest="mine", group="text", order="id").withColumn("folded", manifest.fold(F.col("mine"), F.col("proof"))).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1 and all(r.folded == r.root for r in got)
    assert manifest.prove_rows(rows.where("false"), digest="mine", group="text", order="id").count() == 0


def brute_force_negatives(rows, every, positives, negatives, window):
    low, high = window
    vectors = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows}
    want = set()
    for anchor in (i for i in vectors if i % every == 0):
        label, own = vectors[anchor]
        ranked = sorted((-int(v @ own), i) for i, (_, v) in vectors.items() if i != anchor)
        for score, positive in [x for x in ranked if vectors[x[1]][0] == label][:positives]:
            near = [x for x in ranked if vectors[x[1]][0] != label and low * -score <= 100 * -x[0] <= high * -score][:negatives]
            want |= {(anchor, positive, k, i, -score, -s) for k, (s, i) in enumerate(near, 1)}
    return want


def test_hard_negatives_equal_brute_force(spark):
    source = np.random.default_rng(4)
    centres = source.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + source.normal(size=8) * 0.7).round(1).tolist(), i % 3) for i in range(1, 700)]
    rows += [(i, rows[5][1], 1) for i in (700, 701, 702)]  # ties
    odd = [(710, None, 1), (711, [1.0] * 8, None), (712, [None] + [1.0] * 7, 1), (713, [float("nan")] * 8, 1), (714, [float("inf")] * 8, 1), (715, [1.0], 1), (None, [1.0] * 8, 1), rows[9], rows[9]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3).withColumn("score", F.lit("extra"))
    got = hard_negatives.mine_hard_negatives(table, every=10, positives=3, negatives=4, codewords=5, shard_rows=150, block_anchors=30)
    want = brute_force_negatives(rows, 10, 3, 4, (30, 90))
    assert len(want) > 300 and sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.mine_hard_negatives(table.where("vec_id = 711")).count() == 0
    assert hard_negatives.mine_hard_negatives(table.where("false")).count() == 0


def test_cells_come_by_falling_bound_and_bounds_hold():
    source = np.random.default_rng(5)
    vectors, anchor = np.floor(source.normal(size=(500, 6)) * 50), np.floor(source.normal(size=6) * 50)
    books = [hard_negatives.codebook(vectors[:, half], 7, source) for half in (slice(3), slice(3, 6))]
    index = hard_negatives.MultiIndex(books, np.arange(500), np.zeros(500, int), vectors)
    cells = list(index.cells(anchor))
    assert [c[0] for c in cells] == sorted((c[0] for c in cells), reverse=True)
    assert sorted(row for _, a, b in cells for row in range(a, b)) == list(range(500))
    assert all((index.vectors[a:b] @ anchor).max() <= bound + 1e-6 for bound, a, b in cells)


def test_quality_of_held_out_texts(spark):
    """Good texts are random words; bad ones, made up as well, have a bar after each word, somewhere in a long text."""
    source = random.Random(6)
    words = ["".join(source.choices("abcdefgh", k=source.randint(2, 7))) for _ in range(200)]
    rows = [(i, (" | " if i % 4 == 0 else " ").join(source.choices(words, k=source.randint(10, 400))), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(3)
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "quality"), steps=200)
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "é", None), (903, "word " * 60_000, None)], docs.schema)
    judged = quality.score_quality(docs.where("doc_id >= 400").unionByName(odd).withColumn("score", F.lit("clash")), model).collect()
    assert len(judged) == 204 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in judged)
    assert sum(r.predicted != r.quality for r in judged if r.doc_id < 900) <= 4
    scores = {r.doc_id: r.score for r in judged}
    assert scores[900] == scores[901]
    empty = docs.where("false")
    assert quality.score_quality(empty, quality.fit_quality(empty, empty)).count() == 0


def test_chunks_cover_every_byte():
    sizes = [0, 1, 255, 256, 257, 1000, 5000]
    offsets = np.cumsum([0, *sizes])
    text, starts = quality.chunk_starts(offsets)
    for k, size in enumerate(sizes):
        own = starts[text == k] - offsets[k]
        assert own[0] == 0 and own[-1] + quality.CHUNK >= size and (np.diff(own) < quality.CHUNK).all()
        assert len(own) == 1 or own[-1] + quality.CHUNK - quality.STEP < size

"""Hard negatives for contrastive training, found through an inverted multi-index.

Two codebooks, one for each half of a vector, split the rows into cells. What a row of a cell can score with an
anchor is bounded by the halves' scores with their codewords plus the codewords' radii. For each anchor a heap
visits the cells by falling bound and stops as soon as no cell left can change what was found, so results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import stored

FOUND = "anchor_id bigint, wanted bigint, vec_id bigint, score bigint"


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: every component times ``scale``, rounded down, as whole doubles.

    Rows with a null id, label, vector or component, or one that is not finite, take no part, nor do empty vectors and those
    without the commonest number of components (the larger one if two tie). Components too large for scores of
    64 bits are cut to the largest that fits. Of rows that share an id, the one with the smallest label counts, then the smallest vector.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null and label is not null")
    sound = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("vector") > 0))
    size = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    n = size[0] if size else 1
    most = float(int((2**62 / n) ** 0.5))
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x * scale).cast("double"), F.lit(most)), F.lit(-most)))
    rows = sound.where(F.size("vector") == n).withColumn("vector", whole)
    if rows.groupBy("vec_id").count().where("count > 1").isEmpty():
        return rows
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def codebook(points: np.ndarray, size: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Up to ``size`` centres of the points, by k-means from random ones."""
    centres = np.unique(points[random.permutation(len(points))[: 4 * size]], axis=0)
    centres = centres[random.permutation(len(centres))[:size]]
    for _ in range(rounds):
        own = nearest_codeword(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_codeword(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class MultiIndex:
    """Rows of one task, in order of their cells, with the radius of every codeword."""

    def __init__(self, books: list[np.ndarray], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        half = books[0].shape[1]
        codes, self.books, self.radii = [], [], []
        for points, book in ((vectors[:, :half], books[0]), (vectors[:, half:], books[1])):
            used, own = np.unique(nearest_codeword(points, book), return_inverse=True)
            radius = np.zeros(len(used))
            np.maximum.at(radius, own, np.linalg.norm(points - book[used][own], axis=1))
            codes.append(own)
            self.books.append(book[used])
            self.radii.append(radius)
        cell = codes[0] * len(self.books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.edges = np.searchsorted(cell[order], np.arange(len(self.books[0]) * len(self.books[1]) + 1)).tolist()
        self.longest = np.sqrt((vectors**2).sum(axis=1).max())

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Bound, first and last row of every cell, by falling bound."""
        half = self.books[0].shape[1]
        ways = []
        for own, book, radius in zip((anchor[:half], anchor[half:]), self.books, self.radii):
            bound = book @ own + radius * np.linalg.norm(own)
            order = np.argsort(-bound, kind="stable")
            ways.append((order.tolist(), bound[order].tolist()))
        (first, high), (second, low) = ways
        heap = [(-high[0] - low[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = first[i] * len(second) + second[j]
            if self.edges[cell] < self.edges[cell + 1]:
                yield -bound, self.edges[cell], self.edges[cell + 1]
            # Each pair is reached once: along the second half from every pair, along the first only from its start.
            if j + 1 < len(second):
                heapq.heappush(heap, (-high[i] - low[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-high[i + 1] - low[0], i + 1, 0))

    def best(self, anchor_id: int, label: int, anchor: np.ndarray, same: bool, windows: list[tuple[int, int]], k: int, block: int = 2048) -> list[list[tuple[int, int]]]:
        """For each window the k highest scores within it, ties by id, of rows with the anchor's label or without it.

        A window runs from its first to its last score. Cells are scored ``block`` rows at a time.
        """
        top: list[list[tuple[int, int]]] = [[] for _ in windows]
        slack = 0.5 + 1e-12 * self.longest * np.linalg.norm(anchor)  # scores are whole; bounds have rounding errors
        exact = self.longest * np.linalg.norm(anchor) < 2**52
        waiting: list[np.ndarray] = []
        size = 0

        def least(place: int) -> int:
            """The lowest score that can still change a window's result."""
            return -top[place][-1][0] if len(top[place]) == k else windows[place][0]

        def score() -> None:
            rows = np.concatenate(waiting)
            rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != anchor_id)]
            found = (self.vectors[rows] @ anchor).astype(np.int64) if exact else self.vectors[rows].astype(np.int64) @ anchor.astype(np.int64)
            for place, (_, high) in enumerate(windows):
                inside = np.flatnonzero((found >= least(place)) & (found <= high))
                if len(inside) > k:
                    inside = inside[found[inside] >= np.partition(found[inside], -k)[-k]]
                new = zip((-found[inside]).tolist(), self.ids[rows[inside]].tolist())
                top[place] = heapq.nsmallest(k, [*top[place], *new])

        for bound, start, end in self.cells(anchor):
            if bound + slack < min(map(least, range(len(windows)))):
                break
            waiting.append(np.arange(start, end))
            size += end - start
            if size >= block:
                score()
                waiting, size = [], 0
        if waiting:
            score()
        return top


def search(rows: DataFrame, anchors: DataFrame, books: list[np.ndarray], same: bool, k: int, shards: int, blocks: int) -> DataFrame:
    """``anchor_id``, ``wanted`` (number of the window), ``vec_id`` and ``score`` of the k best rows of every window.

    ``rows`` meet ``anchors`` (with ``windows``, an array of first and last score) in blocks of both, so that a task holds one
    block of each.
    """
    def look(key: tuple, own: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, int]] = []
        if own.num_rows and asked.num_rows:
            matrix = lambda table: np.stack([np.frombuffer(x) for x in table.column("vector").to_pylist()])
            index = MultiIndex(books, own.column("vec_id").to_numpy(), own.column("label").to_numpy(), matrix(own))
            for anchor_id, label, vector, windows in zip(asked.column("vec_id").to_pylist(), asked.column("label").to_pylist(), matrix(asked), asked.column("windows").to_pylist()):
                found = index.best(anchor_id, label, vector, same, [(w["first"], w["last"]) for w in windows], k)
                out += [(anchor_id, place, vec_id, -score) for place, best in enumerate(found) for score, vec_id in best]
        columns = zip(*out) if out else ([], [], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "wanted", "vec_id", "score"])

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    own = rows.withColumns({"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)), "block": every(blocks)})
    asked = anchors.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), "shard": every(shards)})
    found = own.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(look, FOUND)
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256,
    codewords: int = 16, sample: int = 4000, shard_rows: int = 10_000, block_anchors: int = 10_000, seed: int = 7,
) -> DataFrame:
    """Rows of other labels that come close to an anchor's positives, but not as close as they are.

    ``vectors`` has vec_id, embedding and label. Anchors are rows whose id is divisible by ``every``. A score is
    the inner product of two vectors as ``integer_vectors`` gives them. An anchor's positives are the
    ``positives`` best other rows of its label; for each, up to ``negatives`` rows of other labels are returned whose score
    lies within ``window``, in percent of the positive's. Returns anchor_id, positive_id, rank from 1,
    negative_id, positive_score and negative_score; of equal scores the smaller id comes first.

    The codebooks learn from about ``sample`` random rows; all rows are filed and searched.
    """
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [x.values.to_numpy().tobytes() for x in batch.column("vector")]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(parts, pa.binary())], ["vec_id", "label", "vector"])

    whole = integer_vectors(vectors, scale).select("vec_id", F.col("label").cast("bigint"), "vector")
    rows = stored(whole.mapInArrow(packed, "vec_id bigint, label bigint, vector binary"), "vectors")
    total = rows.count()
    anchors = stored(rows.where(F.col("vec_id") % every == 0), "anchors")
    wanted = anchors.count()
    if not wanted:
        return vectors.sparkSession.createDataFrame([], schema)
    drawn = (rows.sample(min(1.0, sample / total), seed) if total > sample else rows).select("vector").toArrow().column(0).to_pylist()
    points = np.stack([np.frombuffer(x) for x in drawn or [rows.first()["vector"]]])
    random, half = np.random.default_rng(seed), (points.shape[1] + 1) // 2
    books = [codebook(points[:, :half], codewords, random), codebook(points[:, half:], codewords, random)]
    shards, blocks = -(-total // shard_rows), -(-wanted // block_anchors)
    windows = lambda first, last: F.struct(first.cast("bigint").alias("first"), last.cast("bigint").alias("last"))
    everything = F.array(windows(F.lit(-(2**62)), F.lit(2**62)))
    near = stored(search(rows, anchors.withColumn("windows", everything), books, True, positives, shards, blocks), "positives")
    # 100 * score must lie between both percentages of the positive's score; decimals keep the products whole.
    score, (low, high) = F.col("score").cast("decimal(20,0)"), window
    bounds = windows(F.ceil(score * low / 100), F.floor(score * high / 100))
    asked = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", bounds.alias("window")))).alias("all"))
    asked = anchors.join(asked.select(F.col("anchor_id").alias("vec_id"), F.col("all.window").alias("windows")), "vec_id")
    found = search(rows, stored(asked, "windows"), books, False, negatives, shards, blocks)
    positive = near.select("anchor_id", (F.col("rank") - 1).cast("bigint").alias("wanted"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    result = found.join(positive, ["anchor_id", "wanted"])
    return result.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

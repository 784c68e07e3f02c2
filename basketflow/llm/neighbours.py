"""Approximate nearest neighbours over learned partitions.

A sample's neighbour graph is cut into parts of equal size that keep neighbours together; a small network
learns which part a vector belongs to. It files every vector under its likeliest part and sends each query
to several, where all vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import stored


@dataclass
class Router:
    """One hidden layer from a standardised vector to the scores of the parts."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]

    def hidden(self, vectors: np.ndarray) -> np.ndarray:
        x = (vectors - self.centre) / self.spread
        return np.maximum(np.hstack([x, np.ones((len(x), 1))]) @ self.layers[0], 0)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        h = self.hidden(vectors)
        return np.hstack([h, np.ones((len(h), 1))]) @ self.layers[1]


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other vectors of each."""
    squares = (vectors**2).sum(axis=1)
    near = []
    for a in range(0, len(vectors), 500):
        distance = squares - 2 * vectors[a : a + 500] @ vectors.T
        distance[np.arange(len(distance)), np.arange(a, a + len(distance))] = np.inf
        near.append(np.argpartition(distance, min(k, len(vectors) - 1) - 1, axis=1)[:, :k])
    return np.vstack(near)


def balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Give every vector one of ``parts`` labels, each to equally many, so that few neighbours are parted.

    It starts from halvings along the direction of largest spread. Then vectors move, those with the most
    neighbours in a part first, to the part that has most of their neighbours and still has room.
    """
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        largest = groups.pop(max(range(len(groups)), key=lambda i: len(groups[i])))
        own = vectors[largest] - vectors[largest].mean(axis=0)
        order = largest[np.argsort(own @ np.linalg.eigh(own.T @ own)[1][:, -1], kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    label = np.empty(len(vectors), int)
    for k, group in enumerate(groups):
        label[group] = k
    room = int(np.ceil(1.05 * len(vectors) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        for column in near.T:
            np.add.at(votes, (np.arange(len(vectors)), label[column]), 1)
            np.add.at(votes, (column, label), 1)
        votes[np.arange(len(vectors)), label] += 0.5
        free, new = np.full(parts, room), np.full(len(vectors), -1)
        for pair in np.argsort(-votes, axis=None, kind="stable"):
            node, part = divmod(int(pair), parts)
            if new[node] < 0 and free[part]:
                new[node] = part
                free[part] -= 1
        if (new == label).all():
            break
        label = new
    return label


def fit_router(vectors: np.ndarray, parts: int, neighbours: int = 10, hidden: int = 128, steps: int = 600, seed: int = 7) -> Router:
    """Partition the sample's neighbour graph and learn the parts, by Adam steps on random batches."""
    random = np.random.default_rng(seed)
    label = balanced_parts(vectors, neighbour_graph(vectors, neighbours), parts) if len(vectors) > parts * 2 else np.zeros(len(vectors), int)
    width = vectors.shape[1]
    router = Router(vectors.mean(axis=0), vectors.std(axis=0) + 1e-9, [
        random.normal(0, np.sqrt(2 / width), (width + 1, hidden)), np.zeros((hidden + 1, parts)),
    ])
    moment = [[np.zeros_like(w), np.zeros_like(w)] for w in router.layers]
    for step in range(1, steps + 1):
        batch = random.integers(0, len(vectors), 256)
        x = np.hstack([(vectors[batch] - router.centre) / router.spread, np.ones((256, 1))])
        h = np.hstack([np.maximum(x @ router.layers[0], 0), np.ones((256, 1))])
        score = h @ router.layers[1]
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(256), label[batch]] -= 1
        back = (chance @ router.layers[1][:-1].T) * (h[:, :-1] > 0)
        for w, (m, v), slope in zip(router.layers, moment, (x.T @ back / 256, h.T @ chance / 256)):
            slope = slope + 1e-4 * w
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return router


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without null, zero or non-finite vectors.

    Vectors take part only if they have the commonest number of components, the larger one if two tie. Of rows
    that share an id, the one with the smallest vector counts.
    """
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null and embedding is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = doubles.where(finite & F.exists("embedding", lambda x: x != 0))
    size = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = sound.where(F.size("embedding") == (size[0] if size else 0))
    if rows.groupBy("vec_id").count().where("count > 1").isEmpty():
        return rows
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and Euclidean distances of the k nearest others, nearest first, ties to the smaller id."""
    distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    distance[ids == query_id] = np.inf
    if len(ids) > k:
        close = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
    else:
        close = np.arange(len(ids))
    best = close[np.lexsort((ids[close], distance[close]))][:k]
    best = best[np.isfinite(distance[best])]
    return ids[best], distance[best]


def search(index: DataFrame, queries: DataFrame, k: int, chunks: int) -> DataFrame:
    """The k nearest that each query finds in its parts. ``index`` and ``queries`` have vec_id, embedding, part.

    Large parts are cut into ``chunks``, which are searched apart; each gives k rows for a query at most.
    """
    def compare(key, own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(own) and len(asked):
            vectors, ids = np.stack(own["embedding"].to_numpy()), own["vec_id"].to_numpy()
            for query_id, query in zip(asked["vec_id"], asked["embedding"]):
                found, score = nearest(vectors, ids, query, query_id, k)
                rows.append(pd.DataFrame({"query_id": query_id, "vec_id": found, "score": score}))
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    filed = index.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)))
    sent = queries.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)).cast("array<bigint>")))
    found = filed.groupBy("part", "chunk").cogroup(sent.groupBy("part", "chunk")).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame, every: int = 100, k: int = 10, parts: int = 16, probes: int = 13, sample: int = 5000, chunk_rows: int = 20_000, seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest rows, by Euclidean distance, of every row whose ``vec_id`` is divisible by ``every``.

    Returns query_id, rank from 1, vec_id and score (the distance). ``vectors`` has vec_id and embedding;
    null, zero and non-finite vectors take no part, and a table without others gives no rows. The router
    learns from about ``sample`` random rows; all rows are filed and searched. A query whose ``probes``
    parts hold fewer than k others is searched in all parts. Rows that share an id count as one.
    """
    usable = usable_vectors(vectors)
    rows = usable.count()
    schema = "vec_id bigint, embedding array<double>, part int"
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    drawn = usable.sample(min(1.0, sample / rows), seed).toPandas() if rows > sample else usable.toPandas()
    router = fit_router(np.stack(drawn["embedding"].to_numpy()), parts)

    def route(most: int):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    flat = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                    best = np.argsort(-router.scores(flat), axis=1, kind="stable")[:, :most]
                    row = pa.array(np.repeat(np.arange(batch.num_rows), best.shape[1]))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), pa.array(best.ravel(), pa.int32())], ["vec_id", "embedding", "part"])
        return send

    index = stored(usable.mapInArrow(route(1), schema), "index")
    queries = usable.where(F.col("vec_id") % every == 0)
    chunks = -(-rows // (parts * chunk_rows))
    found = stored(search(index, queries.mapInArrow(route(probes), schema), k, chunks), "found")
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, rows - 1))
    short = queries.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return found
    full = search(index, short.mapInArrow(route(parts), schema), k, chunks)
    return found.join(enough, "query_id", "left_semi").unionByName(full)

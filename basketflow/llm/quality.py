"""Quality of texts by a small convolutional network over their bytes, in NumPy alone.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over the bytes of each chunk;
the highest answer of every filter, wherever it stands, gives the chunk's evidence. The chunks' evidence is
combined into one chance that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import stored
from basketflow.llm.words import slices, utf8

#: Bytes of a chunk, and from the start of one to the next.
CHUNK, STEP = 256, 240
#: What stands behind the end of a text that is shorter than its last chunk.
PAD = 256
#: Bytes under a filter, from one of its places to the next, and numbers that stand for a byte.
WIDTH, STRIDE, DEPTH = 8, 2, 8


def chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and start of every chunk; an empty text has one chunk too."""
    counts = np.maximum(1, -(-(np.diff(offsets) - (CHUNK - STEP)) // STEP))
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return text, offsets[:-1][text] + number * STEP


def chunk_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of chunks as a matrix, filled up with PAD behind the end of their text."""
    at = starts[:, None] + np.arange(CHUNK)
    if not len(data):
        return np.full(at.shape, PAD, np.int16)
    return np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], PAD).astype(np.int16)


@dataclass
class QualityModel:
    """Numbers for each byte, filters over them, weights of the filters' highest answers, and of a text's evidence."""

    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    combine: np.ndarray

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest answer of every filter in each chunk, and its place there."""
        coded = self.bytes[chunks].reshape(len(chunks), -1)
        places = (CHUNK - WIDTH) // STRIDE + 1
        a, b = coded.strides
        windows = np.lib.stride_tricks.as_strided(coded, (len(chunks), places, WIDTH * DEPTH), (a, b * STRIDE * DEPTH, b))
        # One small product for each chunk: many threads would cost more than they save.
        answers = np.ascontiguousarray(windows) @ self.filters
        place = answers.argmax(axis=1)
        return np.take_along_axis(answers, place[:, None], axis=1)[:, 0], place

    def chunk_scores(self, data: np.ndarray, offsets: np.ndarray, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Text and evidence of every chunk, worked out for ``block`` chunks at a time."""
        text, starts = chunk_starts(offsets)
        scores = np.empty(len(text))
        for a in range(0, len(text), block):
            b = a + block
            answers = self.pooled(chunk_bytes(data, starts[a:b], offsets[1:][text[a:b]]))[0]
            scores[a:b] = np.maximum(answers + self.bias, 0) @ self.weights + self.offset
        return text, scores

    def chances(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, scores = self.chunk_scores(data, offsets)
        return 1 / (1 + np.exp(-np.clip(evidence(text, scores, len(offsets) - 1) @ self.combine, -30, 30)))


def evidence(text: np.ndarray, scores: np.ndarray, texts: int) -> np.ndarray:
    """For each text a constant, and the mean and the lowest evidence of its chunks."""
    lowest = np.full(texts, np.inf)
    np.minimum.at(lowest, text, scores)
    return np.stack([np.ones(texts), np.bincount(text, scores, texts) / np.bincount(text, minlength=texts), lowest], axis=1)


def labelled_chunks(docs: DataFrame, labels: DataFrame, sample: int, chunks: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bytes and label of up to ``chunks`` random chunks of each of about ``sample`` random labelled texts."""
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, sample / max(1, labels.count()))
    drawn = stored(labels.sample(share, seed) if share < 1 else labels, "labels")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(seed)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                data, offsets = utf8(part.column("text"))
                text, starts = chunk_starts(offsets)
                order = np.lexsort((random.random(len(text)), text))
                rank = np.arange(len(text)) - np.searchsorted(text, text)
                some = np.sort(order[rank < chunks])
                found = [chunk.tobytes() for chunk in chunk_bytes(data, starts[some], offsets[1:][text[some]])]
                row = pa.array(text[some])
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(row), part.column("quality").take(row), pa.array(found, pa.binary())], ["doc_id", "quality", "chunk"])

    known = docs.select("doc_id", "text").join(drawn, "doc_id")
    rows = known.mapInArrow(cut, "doc_id bigint, quality int, chunk binary").toArrow()
    number = np.unique(rows.column("doc_id").to_numpy(), return_inverse=True)[1]
    return number, np.frombuffer(b"".join(rows.column("chunk").to_pylist()), np.int16).reshape(-1, CHUNK), rows.column("quality").to_numpy()


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 2500, chunks: int = 12, filters: int = 32, steps: int = 800, batch: int = 96, seed: int = 7,
) -> QualityModel:
    """Learn from ``text`` of ``docs`` and ``quality`` (0 or 1, 1 is good) of ``labels``, joined by doc_id.

    About ``sample`` labelled rows, drawn at random, take part, or all if there are fewer, each with up to ``chunks``
    of its chunks, drawn at random from the whole text; so the driver holds a few megabytes however long texts are.
    A chunk has the label of its text. Both labels are drawn equally often. Without labels every text scores 0.5; with one label only, scores lean to it.
    """
    random = np.random.default_rng(seed)
    normal = lambda *shape: random.normal(0, 1, shape).astype(np.float32)
    model = QualityModel(
        normal(PAD + 1, DEPTH), normal(WIDTH * DEPTH, filters) / np.float32(np.sqrt(WIDTH * DEPTH)), np.zeros(filters, np.float32),
        normal(filters) / 10, np.zeros(1, np.float32), np.zeros(3),
    )
    text, data, good = labelled_chunks(docs, labels, sample, chunks, seed)
    if not len(text):
        return model
    _fit_filters(model, text, data, good, steps, batch, random)
    scores = np.concatenate([np.maximum(model.pooled(data[a : a + 256])[0] + model.bias, 0) @ model.weights + model.offset for a in range(0, len(data), 256)])
    truth = np.bincount(text, good) / np.bincount(text)
    known = evidence(text, scores.astype(float), len(truth))
    for _ in range(25):  # logistic regression by Newton steps
        chance = 1 / (1 + np.exp(-np.clip(known @ model.combine, -30, 30)))
        slope = known.T @ (truth - chance) - 0.1 * model.combine
        bend = (known * (chance * (1 - chance))[:, None]).T @ known + 0.1 * np.eye(3)
        model.combine = model.combine + np.linalg.solve(bend, slope)
    return model


def _fit_filters(model: QualityModel, text: np.ndarray, data: np.ndarray, good: np.ndarray, steps: int, batch: int, random: np.random.Generator) -> None:
    """Adam steps on the chance of a chunk's label. Only the place of each filter's highest answer passes its slope on."""
    weight = 1.0 / np.bincount(text)[text]  # a text counts once, whatever its number of chunks
    for label in (0, 1):
        weight[good == label] /= max(weight[good == label].sum(), 1e-9)
    weight /= weight.sum()
    parts = [model.bytes, model.filters, model.bias, model.weights, model.offset]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parts]
    for step in range(1, steps + 1):
        chosen = random.choice(len(data), batch, p=weight)
        chunks = data[chosen]
        answers, place = model.pooled(chunks)
        hidden = np.maximum(answers + model.bias, 0)
        chance = 1 / (1 + np.exp(-np.clip(hidden @ model.weights + model.offset, -30, 30)))
        back = ((chance - good[chosen]) / batch).astype(np.float32)
        inner = back[:, None] * model.weights * (hidden > 0)
        codes = chunks[np.arange(batch)[:, None, None], place[:, :, None] * STRIDE + np.arange(WIDTH)]
        seen = model.bytes[codes].reshape(batch, len(model.bias), -1)
        spread = (inner[:, :, None] * model.filters.T).reshape(-1, DEPTH)
        to_bytes = np.stack([np.bincount(codes.ravel(), column, PAD + 1) for column in spread.T], axis=1)
        slopes = [to_bytes, np.einsum("nf,nfk->kf", inner, seen), inner.sum(axis=0), hidden.T @ back, back.sum(keepdims=True)]
        rate = 0.01 * (1 - step / (steps + 1))
        for part, (m, v), slope in zip(parts, moments, slopes):
            slope = slope.astype(np.float32) + np.float32(1e-5) * part
            m += np.float32(0.1) * (slope - m)
            v += np.float32(0.01) * (slope**2 - v)
            part -= np.float32(rate / (1 - 0.9**step)) * m / (np.sqrt(v / np.float32(1 - 0.99**step)) + np.float32(1e-7))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) to every row.

    All bytes of a text count. A null text counts as empty; an empty text is one chunk without bytes. Columns of
    ``docs`` named like the results are replaced.
    """
    kept = docs.drop("score", "predicted")
    schema = kept.select("*", F.lit(0.0).alias("score")).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.chances(*utf8(part.column("text"))))], schema.names)

    return kept.mapInArrow(judge, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))

"""Language identification by unigram pieces, summed over all ways to cut a word into pieces.

Every language has its own probabilities over one fixed public vocabulary. Words are scored apart, so a
text's likelihood is the product of its words', and each different word is worked out once for a batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.words import LOWER, SPACE_SEPARATED, mix, powers, slices, utf8, word_hashes

UNDECIDED = "und"
SLOTS = 1 << 20
GROUPS = 1 << 16


@dataclass
class PieceTable:
    """Vocabulary pieces by hash: at a hash's slot, ``index`` is a piece's number if ``keys`` agrees, else it is unknown.

    The first bits of a hash choose a factor that leads to its slot, so chosen that no two pieces share one.
    """

    keys: np.ndarray
    index: np.ndarray
    factors: np.ndarray
    longest: int
    count: int


def _slots(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return ((hashes * factors) >> np.uint64(20)).astype(np.int64) & (SLOTS - 1)


def _place_pieces(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, numbers and factors of a table in which every hash has a slot of its own."""
    keys, index, factors = np.zeros(SLOTS, np.uint64), np.full(SLOTS, -1, np.int32), np.ones(GROUPS, np.uint64)
    group = (hashes >> np.uint64(48)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    members = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
    for own in sorted(members, key=len, reverse=True):
        factor = np.uint64(1)
        while len(set(slots := _slots(hashes[own], factor).tolist())) < len(own) or (index[slots] >= 0).any():
            factor += np.uint64(2)
        factors[group[own[0]]], keys[slots], index[slots] = factor, hashes[own], own
    return keys, index, factors


def _span_hashes(power_sums: np.ndarray, inverse: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((power_sums[end] - power_sums[start]) * inverse[start])


def _power_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    return sums, inverse


def read_pieces(model_file: str) -> PieceTable:
    """The vocabulary's pieces, in lower case and without word marks, and all single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = {model.id_to_piece(i).lstrip("▁").lower().encode() for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    pieces = sorted({t for t in texts if len(t) >= 2} | {bytes([b]) for b in range(256)})
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    starts = ends - [len(p) for p in pieces]
    hashes = _span_hashes(*_power_sums(data), starts, ends)
    return PieceTable(*_place_pieces(hashes), max(map(len, pieces)), len(pieces))


class Words:
    """Different words of a batch, longest first, with the pieces that end at each of their bytes.

    Words of over ``most`` bytes are scored in parts of that size, which keeps every product in range.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: PieceTable, most: int = 24):
        parts = -(-(ends - starts) // most)
        self.word = np.repeat(np.arange(len(starts)), parts)
        nth = np.arange(len(self.word)) - np.repeat(np.cumsum(parts) - parts, parts)
        first = starts[self.word] + nth * most
        sizes = np.minimum(ends[self.word] - first, most)
        order = np.argsort(-sizes, kind="stable")
        self.word, first, self.sizes = self.word[order], first[order], sizes[order]
        self.count = len(starts)
        steps = int(self.sizes[0]) if len(sizes) else 0
        self.live = np.searchsorted(-self.sizes, -np.arange(1, steps + 1), "right")  # parts of at least so many bytes
        sums, inverse = _power_sums(data)
        self.pieces = []
        for end in range(1, steps + 1):
            here = first[: self.live[end - 1]] + end
            row = []
            for size in range(1, min(table.longest, end) + 1):
                h = _span_hashes(sums, inverse, here - size, here)
                slot = _slots(h, table.factors[(h >> np.uint64(48)).astype(np.int64)])
                row.append(np.where(table.keys[slot] == h, table.index[slot], -1))
            self.pieces.append(row)

    def forward(self, chances: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Summed chances of all cuts up to each byte, and those of each whole part, for every language.

        ``chances`` has a row for each piece and a last row of zeros for unknown ones.
        """
        sums = [np.ones((len(self.word), chances.shape[1]))]
        for end, (live, row) in enumerate(zip(self.live, self.pieces), 1):
            sums.append(sum(sums[end - size][:live] * chances[numbers] for size, numbers in enumerate(row, 1)))
        whole = np.ones((len(self.word), chances.shape[1]))
        for end, live in enumerate(self.live, 1):
            own = slice(self.live[end] if end < len(self.live) else 0, live)
            whole[own] = sums[end][own]
        return sums, whole

    def log_likelihood(self, chances: np.ndarray) -> np.ndarray:
        """Logarithm of each word's chance in every language."""
        logs = np.log(self.forward(chances)[1])
        return np.stack([np.bincount(self.word, x, self.count) for x in logs.T], axis=1)

    def expected_counts(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``times`` (words by languages)."""
        sums, whole = self.forward(chances)
        after = [np.zeros_like(x) for x in sums]
        for end, live in enumerate(self.live, 1):
            own = slice(self.live[end] if end < len(self.live) else 0, live)
            after[end][own] = times[self.word[own]] / whole[own]
        counts = np.zeros_like(chances)
        for end in range(len(self.live), 0, -1):
            live = self.live[end - 1]
            for size, numbers in enumerate(self.pieces[end - 1], 1):
                use = chances[numbers] * after[end]
                after[end - size][:live] += use
                for k in range(chances.shape[1]):
                    counts[:, k] += np.bincount(numbers % len(chances), use[:, k] * sums[end - size][:live, k], len(chances))
        return counts


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each different word, which of them every word is, and the row that every word is in."""
    starts, ends, hashes, bounds = word_hashes(data, offsets, SPACE_SEPARATED)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return starts[first], ends[first], which, np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))


@dataclass
class LanguageModel:
    """Piece chances and prior log-chance of each language."""

    languages: list[str]
    table: PieceTable | None
    chances: np.ndarray
    prior: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its chance given the text."""
        data, offsets = utf8(texts)
        data = LOWER[data]
        starts, ends, which, row = distinct_words(data, offsets)
        logs = Words(data, starts, ends, self.table).log_likelihood(self.chances)
        total = self.prior + np.stack([np.bincount(row, x[which], len(texts)) for x in logs.T], axis=1)
        best = total.argmax(axis=1)
        return best, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)


def fit_languages(labelled: DataFrame, vocabulary: str | None = None, sample: int = 3000, rounds: int = 3, seed: int = 7) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with either null are left out.

    Each language gives about ``sample`` / number of languages rows, drawn at random, or all that it has;
    only those reach the driver. Piece chances come from ``rounds`` of expectation maximisation. Without any such
    row the model knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    rows = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows)
    if not languages:
        return LanguageModel([], None, np.zeros((1, 0)), np.zeros(0))
    share = {k: min(1.0, sample / len(rows) / n) for k, n in rows.items()}
    known = labelled.sampleBy("lang", share, seed).toPandas()
    if known.empty:
        raise ValueError("the sample is empty; ask for a larger one")
    table = read_pieces(os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    data, offsets = utf8(pa.array(known["text"], pa.string()))
    data = LOWER[data]
    starts, ends, which, row = distinct_words(data, offsets)
    language = np.searchsorted(languages, known["lang"])[row]
    times = np.stack([np.bincount(which[language == k], minlength=len(starts)) for k in range(len(languages))], axis=1)
    words = Words(data, starts, ends, table)
    chances = np.full((table.count + 1, len(languages)), 1 / table.count)
    for _ in range(rounds):
        chances[-1] = 0
        counts = words.expected_counts(chances, times)[:-1] + 0.01
        chances[:-1] = counts / counts.sum(axis=0)
    chances[:-1] = np.maximum(chances[:-1], 1e-9)
    total = sum(rows.values())
    return LanguageModel(languages, table, chances, np.log([rows[k] / total for k in languages]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its chance, to every row, from the whole ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model knows no language. Columns of ``docs`` with the same names
    as the results are replaced; rows are otherwise kept as they are, repeated ones too.
    """
    kept = docs.drop("lang_pred", "score")
    if not model.languages:
        return kept.withColumns({"lang_pred": F.lit(UNDECIDED), "score": F.lit(0.0)})
    fields = [*kept.schema.fields]
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, object)
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                best, score = model.score(part.column("text"))
                columns = [part.column(f.name) for f in fields]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(names[best], pa.string()), pa.array(score)], schema.names)

    decided = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return kept.mapInArrow(judge, schema).withColumns({
        "lang_pred": F.when(decided, F.col("lang_pred")).otherwise(UNDECIDED),
        "score": F.when(decided, F.col("score")).otherwise(0.0),
    })


def for_learning(id_column: str = "doc_id") -> Column:
    """True for the three quarters of ids to learn from; the rest is held out."""
    return F.crc32(F.col(id_column).cast("string")) % 4 != 2

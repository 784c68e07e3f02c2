"""Toxic spans by a linear-chain conditional random field over the words of a text.

Each word is in one of two states, harmless or toxic. The weights of the word and of its two neighbours, and
those of moving between states, give every word's chance of being toxic given the whole text, by the forward
and backward recursions. With two states both need only the odds of the states, one number for each word.

Labels are known for whole texts only: a text is toxic if one of its words is, whichever that may be. The
weights are those that make the given labels likeliest, summed over all states that agree with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import stored
from basketflow.llm.words import LOWER, mix, shingle_sets, slices, utf8, word_hashes

#: Letters, digits and all bytes of other scripts make words.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def followers(bounds: np.ndarray) -> np.ndarray:
    """Places of all words that follow another one of their text; ``bounds`` are the words before each text."""
    inner = np.ones(bounds[-1], bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    return np.flatnonzero(inner)


def stem_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, shortest: int = 5, longest: int = 9) -> Iterator[np.ndarray]:
    """Hashes of the words' first 5, 6, ... 9 bytes, in lower case; 0 for words that have no byte more."""
    low, stems = LOWER[data], np.zeros(len(starts), np.uint64)
    for size in range(1, longest + 1 if len(starts) else 1):
        byte = low[np.minimum(starts + size - 1, len(low) - 1)]
        stems = stems * np.uint64(0x100000001B3) + byte.astype(np.uint64) + np.uint64(1)
        if size >= shortest:
            yield np.where(ends - starts > size, mix(stems), np.uint64(0))


@dataclass
class ToxicityModel:
    """Weights of words and stems by sorted hash, moves between states (from, to), and how marginals become a score.

    ``weights`` has three rows: what a word tells about the word after it, about itself and about the word before it.
    Its last column, of words without a weight, is 0.
    """

    words: np.ndarray
    weights: np.ndarray
    moves: np.ndarray = field(default_factory=lambda: np.array([[1.0, 0.01], [0.6, 0.4]]))
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Place of each word among ``words``, else that of its longest stem there; their number for all others."""
        unknown = len(self.words)
        found = np.full(len(hashes), unknown)
        known = np.append(self.words, np.uint64(0))
        for keys in (*stem_hashes(data, starts, ends), hashes) if unknown else ():
            at = np.searchsorted(self.words, keys)
            found = np.where((known[at] == keys) & (at < unknown), at, found)
        return found

    def factors(self, number: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How much likelier each word and its neighbours are if the word is toxic, apart from the states around it."""
        second = followers(bounds)
        total = self.weights[1][number]
        total[second] += self.weights[0][number[second - 1]]
        total[second - 1] += self.weights[2][number[second]]
        return np.exp(np.clip(total, -25, 25))

    def marginals(self, factors: np.ndarray, bounds: np.ndarray, piece: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of each word to be toxic; and the odds that the words before and after it give.

        ``factors`` are those of the words, ``bounds`` the words before each text. Texts are cut into pieces
        that move forward together, one word at a time: first to find how each piece as a whole turns the odds
        before it into those after it, then again with the odds that the pieces around it give.
        """
        (stay, enter), (leave, remain) = self.moves
        sizes = np.diff(bounds)
        counts = -(-sizes // piece)
        heads = np.cumsum(counts) - counts
        text = np.repeat(np.arange(len(sizes)), counts)
        start = bounds[:-1][text] + (np.arange(len(text)) - heads[text]) * piece
        length = np.minimum(piece, bounds[1:][text] - start)
        order = np.argsort(-length, kind="stable")
        first = start[order]
        live = np.searchsorted(-length[order], -np.arange(1, piece + 1), "right")

        # Weights of ending harmless or toxic (rows), for a start from either state (columns).
        turned = np.zeros((2, 2, len(text)))
        turned[0, 0] = turned[1, 1] = 1
        for step, n in enumerate(live.tolist()):
            harmless, toxic = turned[0, :, :n], turned[1, :, :n]
            new = np.stack([harmless * stay + toxic * leave, factors[first[:n] + step] * (harmless * enter + toxic * remain)])
            turned[:, :, :n] = new / new.sum(axis=(0, 1))
        turned[:, :, order] = turned.copy()

        came, comes = np.zeros(len(text)), np.ones(len(text))
        longest = np.argsort(-counts, kind="stable")
        having = np.searchsorted(-counts[longest], -np.arange(2, counts.max(initial=0) + 1), "right").tolist()
        for step, n in enumerate(having):
            at = heads[longest[:n]] + step
            (hh, th), (ht, tt) = turned[:, :, at]
            came[at + 1] = np.minimum((ht + tt * came[at]) / np.maximum(hh + th * came[at], 1e-300), 1e12)
        for step in range(len(having), 0, -1):
            at = heads[longest[: having[step - 1]]] + step
            (hh, th), (ht, tt) = turned[:, :, at]
            comes[at - 1] = np.minimum((th + tt * comes[at]) / np.maximum(hh + ht * comes[at], 1e-300), 1e12)

        before, after = np.empty(len(factors)), np.empty(len(factors))
        odds = came[order]
        for step, n in enumerate(live.tolist()):
            at, odds = first[:n] + step, odds[:n]
            before[at] = (enter + remain * odds) / (stay + leave * odds)
            odds = np.minimum(before[at] * factors[at], 1e12)
        odds = comes[order]
        for step in range(piece - 1, -1, -1):
            at = first[: live[step]] + step
            after[at] = odds[: len(at)]
            ahead = after[at] * factors[at]
            odds[: len(at)] = np.minimum((leave + remain * ahead) / (stay + enter * ahead), 1e12)
        total = before * factors * after
        return total / (1 + total), before, after

    def surprise(self, factors: np.ndarray, after: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text minus the log of the chance that none of its words is toxic."""
        stay, enter = self.moves[0]
        sums = np.concatenate([[0.0], np.cumsum(np.log1p(enter / stay * factors * after))])
        return np.maximum(sums[bounds[1:]] - sums[bounds[:-1]], 0)

    def evidence(self, chance: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text a constant, the log of the expected number of toxic words plus one, and the highest chance."""
        sums = np.concatenate([[0.0], np.cumsum(chance)])
        total = np.maximum(sums[bounds[1:]] - sums[bounds[:-1]], 0)
        top = np.zeros(len(total))
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            top[full] = np.maximum.reduceat(chance, bounds[:-1][full])
        return np.stack([np.ones(len(total)), np.log1p(total), top], axis=1)


def marking_words(hashes: np.ndarray, row: np.ndarray, toxic: np.ndarray, evidence: float) -> np.ndarray:
    """Words or stems of three toxic texts or more, at least ten times rarer in the others, that chance doesn't explain.

    ``evidence`` is the least log-likelihood ratio of a word that depends on the label against one that doesn't.
    A share of all toxic texts would shut out the words of languages with few texts.
    """
    order = np.lexsort((row, hashes))
    hashes, row = hashes[order], row[order]
    once = np.append(True, (np.diff(hashes) != 0) | (np.diff(row) != 0))[: len(row)]  # a word counts once for a text
    words, at = np.unique(hashes[once], return_inverse=True)
    inside = toxic[row[once]]
    bad, good = np.bincount(at[inside], minlength=len(words)), np.bincount(at[~inside], minlength=len(words))
    n_bad, n_good = max(1, toxic.sum()), max(1, (~toxic).sum())
    ratio = np.zeros(len(words))
    for with_word, size in ((bad, n_bad), (good, n_good)):
        for seen, total in ((with_word, bad + good), (size - with_word, n_bad + n_good - bad - good)):
            ratio += 2 * seen * np.log(np.maximum(seen, 1) * (n_bad + n_good) / (size * np.maximum(total, 1)))
    return words[(bad >= 3) & (ratio > evidence) & (bad / n_bad >= 10 * (good + 0.5) / n_good)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 3000, evidence: float = 20.0, rounds: int = 5, seed: int = 7) -> ToxicityModel:
    """Learn from ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, joined by doc_id.

    About ``sample`` labelled rows, drawn at random, reach the driver, or all if there are fewer. A label
    holds for a whole text; which of its words are toxic is learned. Weights go to words that mark toxic texts,
    and to those that often stand beside them. Copies of a text count once, so that their words don't become marks.
    More ``rounds`` of fitting tie the weights closer to the drawn texts and find fewer of the rarer words elsewhere.
    Rows without a label or text are left out; if one class is missing, every score is the other's.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    share = min(1.0, sample / max(1, labels.count()))
    drawn = stored(labels.sample(share, seed) if share < 1 else labels, "labels")
    known = docs.where("text is not null").select("doc_id", "text").join(drawn, "doc_id").select("text", "toxic").toPandas()
    data, offsets = utf8(pa.array(known["text"], pa.string()))
    starts, ends, hashes, bounds = word_hashes(data, offsets, LETTERS)
    marks = [s[0] if len(s) else 0 for s in shingle_sets(hashes, bounds, 5)]
    once = np.zeros(len(known), bool)
    once[np.unique(np.array(marks, np.uint64), return_index=True)[1]] = True
    toxic = known["toxic"].to_numpy() == 1
    row = np.repeat(np.arange(len(known)), np.diff(bounds))
    used = once[row]
    model = ToxicityModel(np.zeros(0, np.uint64), np.zeros((3, 1)))
    if 0 < toxic.sum() < len(toxic):
        kinds = (hashes, *stem_hashes(data, starts, ends))
        marks = np.unique(np.concatenate([marking_words(h[used & (h > 0)], row[used & (h > 0)], toxic, evidence) for h in kinds]))
        model.words = marks
        marked = (model.numbers(data, starts, ends, hashes) < len(marks)) & toxic[row]
        model.words = np.union1d(marks, company(hashes, row, marked & used, bounds))
        number = model.numbers(data, starts, ends, hashes)
        _start_chain(model, number, marked, bounds)
        _fit_chain(model, number, np.where(once, np.where(toxic, 1, -1), 0), bounds, rounds, np.isin(model.words, marks))
    number = model.numbers(data, starts, ends, hashes)
    chance = model.marginals(model.factors(number, bounds), bounds)[0]
    _fit_calibration(model, model.evidence(chance, bounds)[once], toxic[once])
    return model


def company(hashes: np.ndarray, row: np.ndarray, marked: np.ndarray, bounds: np.ndarray, texts: int = 3) -> np.ndarray:
    """Words that stand beside a marked word in at least so many texts."""
    second = followers(bounds)
    beside = np.concatenate([second[marked[second - 1]], second[marked[second]] - 1])
    pairs = np.unique(np.stack([hashes[beside], row[beside].astype(np.uint64)]), axis=1)
    words, seen = np.unique(pairs[0], return_counts=True)
    return words[seen >= texts]


def _start_chain(model: ToxicityModel, number: np.ndarray, marked: np.ndarray, bounds: np.ndarray) -> None:
    """Begin where words that mark toxic texts are toxic in these, and neighbours tell nothing."""
    second = followers(bounds)
    size = len(model.words) + 1
    bad = np.bincount(number, marked, size)
    share = (marked.sum() + 0.5) / (len(marked) + 1)
    remain = (0.5 + (marked[second] & marked[second - 1]).sum()) / (1 + marked[second - 1].sum())
    model.moves = np.array([[1, share], [1 - remain, remain]])
    model.weights = np.zeros((3, size))
    known = bad > 0
    model.weights[1, known] = np.log((bad + 0.5) / (np.bincount(number, minlength=size) - bad + 0.5))[known] - np.log(share)
    model.weights[:, -1] = 0


def _fit_chain(model: ToxicityModel, number: np.ndarray, label: np.ndarray, bounds: np.ndarray, rounds: int, alone: np.ndarray) -> None:
    """Raise the likelihood of the texts' labels (1 toxic, -1 harmless, 0 unused), by gradient steps on all weights.

    The slope is what the states are expected to be given the labels, less what they are without them. In a
    harmless text no word is toxic; in a toxic one each word's chance grows as the case without any is ruled out.
    Words in ``alone`` tell nothing about their neighbours: labels of whole texts can't part an insult from the words beside it.
    """
    second = followers(bounds)
    first = second - 1
    row = np.repeat(np.arange(len(label)), np.diff(bounds))
    logs, size = np.log(model.moves), model.weights.shape[1]
    speed, speed_m = np.full(model.weights.shape, 1e-9), np.full((2, 2), 1e-9)
    for _ in range(rounds if len(model.words) else 0):
        factors = model.factors(number, bounds)
        chance, before, after = model.marginals(factors, bounds)
        surprise = np.clip(model.surprise(factors, after, bounds), 1e-9, 500)
        pull = np.where(label > 0, 1 / np.expm1(surprise), label)[row]
        gap = pull * chance
        slope = np.stack([np.bincount(number[first], gap[second], size), np.bincount(number, gap, size), np.bincount(number[second], gap[first], size)])
        slope -= 0.1 * model.weights
        speed += slope**2
        model.weights = model.weights + 0.3 * slope / np.sqrt(speed)
        model.weights[:, -1] = 0
        model.weights[::2, :-1][:, alone] = 0
        left, right = before[first] * factors[first], factors[second] * after[second]
        each = np.stack([np.ones(len(first)) * model.moves[0, 0], right * model.moves[0, 1], left * model.moves[1, 0], left * right * model.moves[1, 1]])
        each /= each.sum(axis=0)
        each[0] -= 1  # without a toxic word, all moves are from harmless to harmless
        slope_m = (each @ pull[second]).reshape(2, 2) - 0.1 * logs
        speed_m += slope_m**2
        logs = logs + 0.2 * slope_m / np.sqrt(speed_m)
        logs -= logs[0, 0]
        model.moves = np.exp(logs)


def _fit_calibration(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic regression from a text's evidence to its label, by Newton steps."""
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(evidence @ model.calibration, -30, 30)))
        slope = evidence.T @ (toxic - chance) - 0.1 * model.calibration
        bend = (evidence * (chance * (1 - chance))[:, None]).T @ evidence + 0.1 * np.eye(3)
        model.calibration = model.calibration + np.linalg.solve(bend, slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, span_chance: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``spans`` to every row.

    ``spans`` lists the runs of words more likely toxic than ``span_chance``, as byte offsets start and end
    in the UTF-8 text. A null text counts as empty, and an empty one has the score of a text without any
    toxic word. Columns of ``docs`` named like the results are replaced.
    """
    kept = docs.drop("score", "predicted", "spans")
    spans = F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans")
    schema = kept.select("*", F.lit(0.0).alias("score"), spans).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column("text"))
                starts, ends, hashes, bounds = word_hashes(data, offsets, LETTERS)
                chance = model.marginals(model.factors(model.numbers(data, starts, ends, hashes), bounds), bounds)[0]
                score = 1 / (1 + np.exp(-np.clip(model.evidence(chance, bounds) @ model.calibration, -30, 30)))
                found = np.flatnonzero(chance > span_chance)
                row = np.searchsorted(bounds, found, "right") - 1
                new = np.ones(len(found), bool)
                new[1:] = (np.diff(found) > 1) | (np.diff(row) > 0)
                heads, tails = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(found)) - 1
                own = row[heads]
                places = pa.StructArray.from_arrays(
                    [pa.array(starts[found[heads]] - offsets[own]), pa.array(ends[found[tails[: len(heads)]]] - offsets[own])], ["start", "end"]
                )
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.arange(part.num_rows + 1)), pa.int32()), places)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), lists], schema.names)

    return kept.mapInArrow(judge, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))

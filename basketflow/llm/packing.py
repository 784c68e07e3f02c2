"""Pack token sequences into fixed-length training sequences with little padding."""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import stored
from basketflow.llm.words import slices

#: How the public byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = "<|endoftext|>"
END_ID = 50256
#: White space of this length is beyond the fast encoder's pattern matcher.
LONG_BLANK = re.compile(r"\s{200000}")


class PartIds(dict):
    """Ids, as bytes, of texts that follow a blank; None for those that touch white space, where a cut changes the ids."""

    def __init__(self, encode: Callable[[str], list[int]], most: int):
        self.encode, self.most = encode, most

    def __missing__(self, text: str) -> bytes | None:
        if len(self) >= self.most:
            self.clear()
        apart = text and not text[0].isspace() and not text[-1].isspace()
        self[text] = ids = array("I", self.encode(" " + text)).tobytes() if apart else None
        return ids


def slow_encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """The same vocabulary in its JSON form, whose encoder takes any text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{os.path.splitext(ranks_file)[0]}.json")
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def byte_bpe_encoder(ranks_file: str, cached: int = 300_000) -> Callable[[str], np.ndarray]:
    """A function from text to its ids (uint32) under the rank file's byte-level vocabulary.

    A single blank between two other characters always begins a new piece of the split, so a text may be
    cut there and its parts encoded one by one; parts seen before come from a cache of ``cached`` entries.
    The end-of-text mark within a text has its own id, as the vocabulary's JSON form gives it.
    """
    import tiktoken

    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END: END_ID})
    known = PartIds(encoding.encode_ordinary, cached)

    def encode(text: str) -> np.ndarray:
        if len(text) >= 200_000 and LONG_BLANK.search(text):
            return np.array(slow_encoder(ranks_file)(text), np.uint32)
        first, *rest = text.split(" ")
        parts = list(map(known.__getitem__, rest))
        if None in parts or first[-1:].isspace() or END in text:
            return np.frombuffer(array("I", encoding.encode(text, allowed_special="all")), np.uint32)
        return np.frombuffer(array("I", encoding.encode_ordinary(first)).tobytes() + b"".join(parts), np.uint32)

    return encode


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Shortest-pack-first: which lengths share a sequence, and how many sequences are filled so.

    Lengths are placed longest first, each into the emptiest open packs that hold it, for as many packs
    at once as there are; so the work depends on the number of different lengths, not on the documents.
    """
    open_packs: list[dict[tuple[int, ...], int]] = [{} for _ in range(size + 1)]  # by tokens in use
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        filled: list[tuple[int, tuple[int, ...], int]] = []
        for used in range(1, size - length + 1):
            packs = open_packs[used]
            while left and packs:
                pattern, count = packs.popitem()
                taken = min(left, count)
                if count > taken:
                    packs[pattern] = count - taken
                filled.append((used + length, (*pattern, length), taken))
                left -= taken
            if not left:
                break
        if left:
            filled.append((length, (length,), left))
        for used, pattern, count in filled:
            open_packs[used][pattern] = open_packs[used].get(pattern, 0) + count
    return [(pattern, count) for packs in open_packs for pattern, count in packs.items()]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, offset): where the pieces of that length go."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    ranks: Counter[int] = Counter()
    sequence = 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.setdefault(length, []).append((ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return {length: np.array(x, np.int64) for length, x in rows.items()}


def token_pieces(docs: DataFrame, ranks_file: str, end_id: int, size: int, with_ids: bool) -> DataFrame:
    """Encode each text, end it with ``end_id`` and cut it into pieces of ``size`` tokens and a rest.

    ``task`` and ``nth`` number the pieces of each length within the task that made them.
    """
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, task int, nth bigint" + ", ids array<int>" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, task = byte_bpe_encoder(ranks_file), Counter(), TaskContext.get().partitionId()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows: list[list] = [[] for _ in names]
            for doc, text in zip(batch.column(0).to_pylist(), pc.fill_null(batch.column(1), "")):
                ids = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4", copy=False)
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    row = (doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, seen[len(piece)], piece.astype(np.int32))
                    seen[len(piece)] += 1
                    for column, value in zip(rows, row):
                        column.append(value)
            kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, end_id: int = 1, size: int = 2048, with_ids: bool = True) -> DataFrame:
    """Place every token of ``doc_id``, ``text`` in a sequence of at most ``size`` tokens.

    Returns a row per piece of a document: doc_id, start (tokens of the document before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset in
    the sequence, and with ``with_ids`` the ids. ``vocabulary`` is the folder with the public tokenizers,
    by default that in TOKENIZER_DIR. A null or empty text is its end mark alone; repeated rows are packed
    one by one; other columns are left out.

    Only the histogram of lengths, at most ``size`` numbers, reaches the driver. Pieces are then ranked
    among those of their length, and a piece's rank says which sequence it fills.
    """
    ranks_file = os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(token_pieces(docs, ranks_file, end_id, size, with_ids), "pieces")
    counts = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")), "lengths")
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("pieces")).collect()}
    places = slots(packing_patterns(histogram, size))
    so_far = F.sum("pieces").over(Window.partitionBy("length").orderBy("task"))
    first = counts.select("length", "task", (so_far - F.col("pieces")).alias("first"))
    ranked = pieces.join(first, ["length", "task"]).withColumn("rank", F.col("first") + F.col("nth"))

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        sequence, offset = np.zeros((2, len(length)), np.int64)
        for size_ in np.unique(length):
            own = length == size_
            table = places[int(size_)]
            slot = table[np.searchsorted(table[:, 0], rank[own], "right") - 1]
            sequence[own], offset[own] = slot[:, 1] + rank[own] - slot[:, 0], slot[:, 2]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    # Only lengths and ranks go to Python; the ids stay where they are.
    placed = F.pandas_udf(place, "sequence_id bigint, offset bigint")("length", "rank")
    return ranked.select(*names, placed.alias("_place")).select(*names, "_place.*")

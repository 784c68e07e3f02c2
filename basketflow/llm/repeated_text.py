"""Remove long byte strings that stand earlier in the collection, by sorting aligned suffixes column by column.

Every string of ``LENGTH`` bytes chooses one of its positions as anchor, by its bytes alone, so equal strings
choose alike and stand aligned at their anchors. That splits the collection into groups by anchor. Within a
group the order of all suffixes is built from the last column to the first: each round puts one symbol
before every suffix, which moves it, by a stable sort on that symbol, within the order so far; the lengths
of the prefixes that neighbours share are updated with it. Neighbours that share ``LENGTH`` bytes are equal
strings. Groups arrive sorted through Spark's shuffle files and are worked off one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import stored, with_given_ids, with_own_ids
from basketflow.llm.words import BLOCK, mix, powers, slices, utf8

LENGTH = 100
#: Bytes that are hashed to choose the anchor, and the positions to choose from.
SEED = 32
CHOICES = LENGTH - SEED + 1
PLACE_BITS = 28


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of LENGTH bytes that lie within one text.

    Returns for each anchor its position, the first and last string start that chose it, the hash of the
    bytes that begin there, and one of all bytes that those strings cover.
    """
    none = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    if len(data) < LENGTH:
        return none
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    seeds = mix((sums[SEED:] - sums[:-SEED]) * inverse[: len(data) - SEED + 1])
    # The smallest hash wins, of equal ones the first: positions stand in the low bits.
    least = (seeds & ~np.uint64((1 << PLACE_BITS) - 1)) | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while width * 2 <= CHOICES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(data) - LENGTH + 1], least[CHOICES - width :][: len(data) - LENGTH + 1])
    whole = np.ones(len(least), bool)  # strings that don't run into the next text
    for end in offsets[1:-1]:
        whole[max(0, end - LENGTH + 1) : end] = False
    starts = np.flatnonzero(whole)
    if not len(starts):
        return none
    place = (least[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    new = np.append(True, np.diff(place) != 0)
    first = starts[new]
    last = starts[np.append(new[1:], True)]
    place = place[new]
    cover = mix((sums[last + LENGTH] - sums[first]) * inverse[first] + (place - first).astype(np.uint64) * np.uint64(128) + (place - last).astype(np.uint64))
    return place, first, last, seeds[place], cover


def anchors_by_block(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchors`` of every BLOCK of string starts, with the bytes that these strings run on into.

    A run of strings with one anchor that crosses into the next block gives two rows with that anchor.
    """
    for a in range(0, len(data), BLOCK):
        b = min(a + BLOCK + LENGTH - 1, len(data))
        inner = offsets[np.searchsorted(offsets, a, "right") : np.searchsorted(offsets, b)] - a
        place, first, last, seed, cover = anchors(data[a:b], np.concatenate([[0], inner, [b - a]]))
        yield place + a, first + a, last + a, seed, cover


def anchor_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place``, ``before`` and ``after`` (first and last start, counted back from the place), ``seed``, ``cover`` and ``copy``.

    Of anchors with equal cover in one stretch of input only the earliest has to be compared with others.
    The rest are marked as copies and get one of 65,536 small seeds and no cover, so that a string repeated
    without end is spread over all tasks.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column(1))
                if not len(data):
                    continue
                place, first, last, seed, cover = map(np.concatenate, zip(*anchors_by_block(data, offsets)))
                row = np.searchsorted(offsets, place, "right") - 1
                doc = part.column(0).to_numpy()[row]
                order = np.lexsort((place, doc, cover))
                copy = np.zeros(len(place), bool)
                copy[order[1:]] = np.diff(cover[order]) == 0
                seed[copy] = ((doc + place)[copy] & 0xFFFF).astype(np.uint64)
                cover[copy] = 0
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array((place - offsets[row]).astype(np.int32)), pa.array((place - first).astype(np.int16)),
                     pa.array((place - last).astype(np.int16)), pa.array(seed.view(np.int64)), pa.array(cover.view(np.int64)), pa.array(copy)],
                    ["doc_id", "place", "before", "after", "seed", "cover", "copy"],
                )

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id bigint, place int, before smallint, after smallint, seed bigint, cover bigint, copy boolean")


def earlier_strings(group: np.ndarray, age: np.ndarray, before: np.ndarray, after: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each row and number of bytes before its anchor: does an earlier row of its group have the string that starts there?

    Rows are sorted by ``group``; ``age`` orders them by where they stand in the collection. ``texts`` run
    from ``before`` bytes before the anchor to the end of the last string.
    """
    rows, columns = len(texts), CHOICES - 1 + LENGTH
    symbols = np.zeros((columns, rows), np.int64)  # 0: no byte of this row
    for k, text in enumerate(texts):
        at = CHOICES - 1 - before[k]
        symbols[at : at + len(text), k] = np.frombuffer(text, np.uint8).astype(np.int64) + 1
    order, shared = np.arange(rows), np.zeros(rows, np.int64)
    found = np.zeros((rows, CHOICES), bool)
    for column in range(columns - 1, -1, -1):
        key = group[order] * 257 + symbols[column][order]
        moved = np.argsort(key, kind="stable")
        key, order = key[moved], order[moved]
        same = np.flatnonzero((key[1:] == key[:-1]) & (symbols[column][order[1:]] > 0)) + 1
        # What two rows share is the least that neighbours between them shared in the order before.
        a, b = moved[same - 1] + 1, moved[same] + 1
        least = shared[b - 1]
        if len(far := np.flatnonzero(b - a > 1)):
            padded = np.append(shared, 0)
            least[far] = np.minimum.reduceat(padded, np.stack([a[far], b[far]], axis=1).ravel())[::2]
        shared = np.zeros(rows, np.int64)
        shared[same] = least + 1
        if column < CHOICES:
            heads = np.flatnonzero(shared < LENGTH)
            oldest = np.minimum.reduceat(age[order], heads)
            later = age[order] > np.repeat(oldest, np.diff(np.append(heads, rows)))
            found[order[later], CHOICES - 1 - column] = True
    return found


def repeated_spans(docs: DataFrame, block: int = 20_000, most: int = 50_000) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of stretches, in bytes, that strings of LENGTH bytes cover which start earlier too.

    Earlier is a smaller doc_id, or an earlier start in the same text; stretches of one text may overlap.
    doc_id must be unique and not null.
    Groups are sorted in blocks of about ``block`` rows. Groups of over ``most`` rows don't fit one task:
    their strings are grouped by hash instead, which Spark sums up before it moves them.
    """
    # Both windows below find their rows together in one partitioning by seed.
    # Most repeats are copies of all that an anchor's strings cover; only the first of each kind is compared further.
    kind = Window.partitionBy("seed", "cover").orderBy("doc_id", "place")
    seed = Window.partitionBy("seed")
    rows = anchor_rows(docs).repartition("seed").withColumn("copy", F.col("copy") | (F.row_number().over(kind) > 1)).withColumns(
        {"low": F.min("cover").over(seed), "high": F.max("cover").over(seed), "crowd": F.sum((~F.col("copy")).cast("int")).over(seed)}
    )
    rows = stored(rows.where("copy or low < high").select("doc_id", "place", "before", "after", "seed", "copy", (F.col("crowd") > most).alias("crowded")), "anchors")
    copies = rows.where("copy").select(
        "doc_id", (F.col("place") - F.col("before")).alias("start"), (F.col("place") - F.col("after") + LENGTH).alias("end")
    )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for doc, text, asked in zip(*(part.column(c) for c in ("doc_id", "text", "_asked"))):
                    if not asked.is_valid:
                        continue
                    data, rows = text.as_py().encode(), pa.RecordBatch.from_struct_array(asked.values)
                    place, before, after = (rows.column(c).to_numpy() for c in ("place", "before", "after"))
                    texts = [data[a:b] for a, b in zip((place - before).tolist(), (place - after + LENGTH).tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()] * len(rows), pa.int64()), *rows.columns, pa.array(texts, pa.binary())], ["doc_id", "seed", "place", "before", "after", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "seed", block):
            doc, place, before, after, seeds = (table.column(c).to_numpy() for c in ("doc_id", "place", "before", "after", "seed"))
            age = np.empty(len(doc), np.int64)
            age[np.lexsort((place, doc))] = np.arange(len(doc))
            group = np.cumsum(np.append(0, np.diff(seeds) != 0))
            found = np.zeros((len(doc), CHOICES + 2), np.int8)
            found[:, 1:-1] = earlier_strings(group, age, before.astype(np.int64), after, table.column("bytes").to_pylist())
            edges = np.diff(found, axis=1)
            row, near = np.nonzero(edges == 1)  # runs of starts, counted back from the anchor
            _, far = np.nonzero(edges == -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row]), pa.array((place[row] - far + 1).astype(np.int32)), pa.array((place[row] - near + LENGTH).astype(np.int32))], ["doc_id", "start", "end"]
            )

    def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, place, before, after, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "place", "before", "after", "bytes"))):
                starts = range(before - after + 1)
                digests = [hashlib.blake2b(text[k : k + LENGTH], digest_size=16).digest() for k in starts]
                yield pa.RecordBatch.from_arrays([pa.array(digests), pa.array([doc] * len(starts)), pa.array([place - before + k for k in starts], pa.int32())], ["string", "doc_id", "start"])

    def contexts(chosen: str) -> DataFrame:
        asked = rows.where("not copy").where(chosen).groupBy("doc_id").agg(F.collect_list(F.struct("seed", "place", "before", "after")).alias("_asked"))
        # A left join of all columns shuffles the texts just as the final one does, so that Spark moves them only once.
        return docs.join(asked, "doc_id", "left").mapInArrow(
            cut_out, "doc_id bigint, seed bigint, place int, before smallint, after smallint, bytes binary"
        )

    compared = contexts("not crowded").repartition("seed").sortWithinPartitions("seed").mapInArrow(compare, "doc_id bigint, start int, end int")
    if rows.where("crowded").isEmpty():
        return copies.unionByName(compared)
    strings = stored(contexts("crowded").mapInArrow(single_strings, "string binary, doc_id bigint, start int"), "strings")
    first = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    later = strings.join(first, "string").where(F.struct("doc_id", "start") != F.col("first")).select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))
    return copies.unionByName(compared).unionByName(later)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, least: int) -> Iterator[pa.Table]:
    """Tables of at least ``least`` rows, but the last, that never part rows with an equal value of the sorted ``column``."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append(batch)
        if sum(b.num_rows for b in kept) >= least:
            table = pa.Table.from_batches(kept)
            values = table.column(column).to_numpy()
            if cut := int(np.searchsorted(values, values[-1])):
                yield table.slice(0, cut)
                kept = table.slice(cut).to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def inner_characters(data: bytes, start: int, end: int) -> list[int]:
    """The stretch without characters that begin before it or end after it; nothing if none is left."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return [start, end] if start < end else []


def remove_repeats(docs: DataFrame, whole_characters: bool = False, most: int = 50_000) -> DataFrame:
    """Take out of every text all bytes that a string of LENGTH bytes covers which also starts earlier.

    Earlier is a smaller doc_id, or an earlier start in the same text; matches stay within one text and
    are judged on the texts as given. Adds ``removed`` (array of start and end in bytes, apart from each
    other) and ``kept``, the remaining bytes. With ``whole_characters``, characters that a stretch covers
    only in part stay, so that what is kept is valid text. ``most`` is that of ``repeated_spans``. A null text counts as empty; columns with the new names are replaced.
    Rows that share a doc_id count as separate texts, in the order they are read; those without one come last.
    """
    docs = with_own_ids(docs.drop("removed", "kept"))
    spans = repeated_spans(docs, most=most).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    joined = docs.join(spans, "doc_id", "left")
    names = [c for c in joined.columns if c != "_spans"]
    ranges = F.array().cast("array<struct<start:bigint,end:bigint>>").alias("removed")
    schema = docs.select(*names, ranges, F.lit(b"").alias("kept")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                removed, kept = [], []
                for text, spans in zip(part.column("text"), part.column("_spans").to_pylist()):
                    data, runs = (text.as_py() or "").encode(), []
                    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                        if runs and start <= runs[-1][1]:
                            runs[-1][1] = max(end, runs[-1][1])
                        else:
                            runs.append([start, end])
                    if whole_characters:
                        runs = [run for a, b in runs if (run := inner_characters(data, a, b))]
                    edges = [0, *(x for run in runs for x in run), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append([{"start": a, "end": b} for a, b in runs])
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(removed, kind), pa.array(kept, pa.binary())], schema.names)

    return with_given_ids(joined.mapInArrow(cut, schema))

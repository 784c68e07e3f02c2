"""Join documents whose sets of word n-grams are nearly equal, as a blocked sparse matrix product.

Documents are rows and n-grams are columns of a sparse 0/1 matrix; its product with its own transpose
counts the n-grams that two documents share. Only entries above a bound are wanted, and the bound follows
from the sizes: sets of a and b n-grams with Jaccard similarity t share at least t (a + b) / (1 + t). So

* columns are ordered from rare to common, and of each row only the first block is multiplied that a
  linked row must touch: all but t times its size, plus one;
* pairs are discarded at once if their sizes, and how far into its row each has the shared column, leave
  fewer columns than the bound;
* what is left is multiplied over all columns, block by block; the counts add up to the exact overlap.

Rows with equal sets are one row of the matrix. Within a column, rows are first multiplied with the
one that has it earliest, the likely original of a group of copies; pairs that are linked already through others need no product of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.graph import connected_components
from basketflow.llm.tables import busy_keys, in_all_parts, in_one_part, stored
from basketflow.llm.words import SPACE_SEPARATED, mix, shingle_sets, slices, utf8, word_hashes

#: Counters for column frequencies: 2**COUNTER_BITS of them, whatever the input.
COUNTER_BITS = 22
BLOCKS = 64
#: Columns that a block of a row has on average, at most.
ROW_BLOCK = 4096


def row_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Runs of a batch's rows with the sorted n-gram hashes of each row's text."""
    for part in slices(batch, "text"):
        _, _, hashes, bounds = word_hashes(*utf8(part.column("text")), SPACE_SEPARATED)
        yield part, list(shingle_sets(hashes, bounds, words))


def column_levels(docs: DataFrame, words: int) -> np.ndarray:
    """How common columns are, on a logarithmic scale, by the upper bits of their hash.

    Counts cover all documents. Columns that share a counter count together, which may part two columns'
    order but not the result: any one order of columns gives it.
    """
    size = (1 << COUNTER_BITS) // BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for _, sets in row_sets(batch, words):
                np.add.at(total, (np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([x.tobytes() for x in total.reshape(BLOCKS, size)])], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts.as_py(), np.uint32).astype(np.float64)
        if totals:
            levels = [np.minimum(255, 6 * np.log2(1 + x)).astype(np.uint8).tobytes() for x in totals.values()]
            yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(levels)], ["block", "levels"])

    counted = docs.select("text").mapInArrow(count, "block int, counts binary")
    levels = np.zeros((BLOCKS, size), np.uint8)
    for block, row in counted.repartition(BLOCKS, "block").mapInArrow(add, "block int, levels binary").collect():
        levels[block] = np.frombuffer(row, np.uint8)
    return levels.ravel()


def first_blocks(docs: DataFrame, words: int, share: tuple[int, int], levels: np.ndarray) -> DataFrame:
    """``doc_id``, ``sign`` (equal for equal sets), ``size`` and ``columns``, the block that a linked row must touch."""
    part, whole = share

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in row_sets(batch, words):
                signs, blocks = [], []
                for s in sets:
                    common = levels[(s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                    key = np.sort((common.astype(np.uint64) << np.uint64(56)) | (s & np.uint64((1 << 56) - 1)))
                    blocks.append(key[: len(s) - -(-part * len(s) // whole) + 1].view(np.int64) if len(s) else key.view(np.int64))
                    signs.append(int(mix(s).sum().view(np.int64)) if len(s) else None)
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(signs, pa.int64()), sizes, pa.array(blocks, pa.list_(pa.int64()))], ["doc_id", "sign", "size", "columns"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, sign bigint, size bigint, columns array<bigint>")


def linked(pairs: DataFrame, docs: DataFrame, words: int, share: tuple[int, int]) -> DataFrame:
    """Those ``pairs`` (a, b, sizes, bits) of documents whose whole rows overlap enough.

    Both rows are cut into 2**bits blocks of columns, by the upper bits of the columns' hashes. Each pair of
    blocks is multiplied alone, and the counts of a pair are added up, so long texts never meet whole. A document
    with very many pairs is copied to several tasks.
    """
    part, whole = share

    def whole_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in row_sets(batch, words):
                found = []
                for node, bits, s in zip(rows.column(0).to_pylist(), rows.column(2).to_pylist(), sets):
                    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - max(bits, 1))
                    found += [(node, bits, k, x) for k, x in enumerate(np.split(s.view(np.int64), np.searchsorted(s, edges))) if len(x)]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())))],
                        ["node", "bits", "block", "columns"],
                    )

    asked = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"), "bits").distinct(), "asked")
    rows = stored(
        docs.select("doc_id", "text").join(asked, "doc_id").select("doc_id", "text", "bits").mapInArrow(whole_rows, "node bigint, bits int, block int, columns array<bigint>"),
        "rows",
    )
    product = pairs
    busy = {end: busy_keys(pairs, end) for end in "ab"}
    for end in "ab":
        product = in_one_part(product, end, busy[end], f"part_{end}")
    a, b = (
        in_all_parts(rows.withColumnRenamed("node", end), end, busy[end], f"part_{end}").withColumnRenamed("columns", f"columns_{end}") for end in "ab"
    )
    product = product.join(b, ["b", "bits", "part_b"]).join(a, ["a", "bits", "block", "part_a"])
    counts = product.select("a", "b", "sizes", F.size(F.array_intersect("columns_a", "columns_b")).alias("shared"))
    overlap = counts.groupBy("a", "b", "sizes").agg(F.sum("shared").alias("overlap"))
    return overlap.where(F.col("overlap") * (part + whole) >= F.col("sizes") * part).select("a", "b")


def near_duplicate_groups(docs: DataFrame, words: int = 5, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``share`` (part, whole); components follow links to any length and are named by their smallest
    doc_id. A text with fewer words is one shingle; a null text or one without words has none and stays
    alone. doc_id must be unique and not null; other columns are left out.
    """
    part, whole = share
    blocks = stored(first_blocks(docs, words, share, column_levels(docs, words)), "blocks")
    distinct = blocks.where("sign is not null").groupBy("sign").agg(
        F.min("doc_id").alias("node"), F.first("size").alias("size"), F.first("columns").alias("columns"), F.count("*").alias("copies")
    )
    cells = distinct.select("node", "size", F.posexplode("columns").alias("at", "column"))
    hubs = cells.groupBy("column").agg(F.count("*").alias("rows"), F.min(F.struct("at", "node", "size")).alias("hub")).where("rows > 1").drop("rows")
    touched = stored(cells.join(hubs, "column"), "columns")

    def may_link(x: str, y: str) -> Column:
        """True unless the sizes, or the columns before this one, keep the overlap below the bound."""
        left = F.least(*(F.col(f"{r}.size") - F.col(f"{r}.at") for r in (x, y)))
        return left * (part + whole) >= (F.col(f"{x}.size") + F.col(f"{y}.size")) * part

    def pair(x: str, y: str) -> Column:
        """The two nodes, the sum of their sizes, and the bits that number the blocks their rows are cut into."""
        bits = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(f"{x}.size", f"{y}.size") / ROW_BLOCK))).cast("int")
        return F.struct(
            F.least(f"{x}.node", f"{y}.node").alias("a"), F.greatest(f"{x}.node", f"{y}.node").alias("b"),
            (F.col(f"{x}.size") + F.col(f"{y}.size")).alias("sizes"), bits.alias("bits"),
        )

    row = F.struct("node", "size", "at").alias("row")
    first = stored(
        touched.select("hub", row).where((F.col("row.node") != F.col("hub.node")) & may_link("row", "hub")).select(pair("row", "hub").alias("p")).distinct().select("p.*"),
        "pairs",
    )
    links = stored(linked(first, docs, words, share), "links")
    groups = connected_components(links, "a", "b")
    # Pairs of one column that no chain of links joins so far.
    named = touched.drop("hub").join(groups, "node", "left").select("column", row, F.coalesce("component", "node").alias("group"))
    apart = named.join(named.groupBy("column").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high"), "column", "left_semi")
    apart = stored(apart, "apart")
    other = apart.select("column", F.col("row").alias("other"), F.col("group").alias("other_group"))
    rest = stored(
        apart.join(other, "column").where((F.col("group") < F.col("other_group")) & may_link("row", "other"))
        .select(pair("row", "other").alias("p")).distinct().select("p.*").join(first, ["a", "b"], "left_anti"),
        "pairs",
    )
    links = links.unionByName(linked(rest, docs, words, share))
    groups = stored(connected_components(links, "a", "b"), "groups")
    signs = distinct.select("sign", "node").join(groups, "node", "left").select("sign", F.coalesce("component", "node").alias("component_id"))
    named, busy = blocks.select("doc_id", "sign", F.col("size").alias("n_shingles")), busy_keys(blocks, "sign")
    return in_one_part(named, "sign", busy, "part").join(in_all_parts(signs, "sign", busy, "part"), ["sign", "part"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

"""Merkle manifest of a dataset: one digest that changes with any row, and for every row the proof that it belongs.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves of a last tree. Every
``FANOUT`` neighbours hash to the node above them. Only every ``LEVELS``-th level is written; the nodes between
are hashed again from the level below where a proof needs them, one aligned subtree at a time, and dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import stored

FANOUT = 3
#: Levels from one written level to the next; a subtree between them has FANOUT ** LEVELS nodes at its foot.
LEVELS = 3
SUBTREE = FANOUT**LEVELS


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the columns' values: each as its length in bytes, a colon and its text; null as a hyphen."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def joined_digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the digests beside its way up lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for a proof: that of all its digests in order, from the row's neighbours up to the root's children."""
    return joined_digest(F.transform(proof, lambda step: F.concat(step["left"], step["right"])))


def leaves_in_order(leaves: DataFrame) -> DataFrame:
    """Add ``_place``, a leaf's position in its ``_tree`` by ``_order``, from 0, and ``_size``, the number of leaves there.

    Each task counts its own stretch of the sorted rows; one row for each stretch of a tree turns that into positions.
    """
    rows = leaves.orderBy("_tree", "_order").withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    rows = stored(rows.drop("_order"), "leaves")
    tree = Window.partitionBy("_tree")
    before = F.sum("_count").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy("_tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_count"))
    parts = stored(parts.select("_tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_count").over(tree).alias("_size")), "stretches")
    return rows.join(parts, ["_tree", "_part"]).withColumn("_place", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def parents(nodes: str) -> str:
    """SQL for the digests of every FANOUT neighbours in an array of digests; the last ones may be fewer."""
    return f"transform(sequence(1, size({nodes}), {FANOUT}), first -> sha2(array_join(slice({nodes}, first, {FANOUT}), ''), 256))"


def subtrees(level: DataFrame) -> DataFrame:
    """Rows of a written level gathered by aligned subtree, with the nodes that were not written.

    ``_members`` are the level's rows in order; ``_0``, ``_1`` ... are the digests of the subtree's levels. A tree
    that has come down to one node gets no further levels: its digest stays as it is.
    """
    member = F.struct("_place", *[c for c in level.columns if c not in ("_place", "_size", "_tree")])
    rows = level.groupBy("_tree", F.floor(F.col("_place") / SUBTREE).alias("_above")).agg(
        F.sort_array(F.collect_list(member)).alias("_members"), F.max("_size").alias("_size")
    )
    rows = rows.withColumn("_0", F.col("_members")["_digest"])
    for k in range(LEVELS):
        rows = rows.withColumn(f"_{k + 1}", F.expr(f"if(_size > {FANOUT**k}, {parents(f'_{k}')}, _{k})"))
    return rows


def written_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and every LEVELS-th level above them, up to where each tree has one node."""
    levels = [stored(leaves, "level")]
    while (levels[-1].agg(F.max("_size")).first()[0] or 1) > 1:
        rows = subtrees(levels[-1])
        size = F.ceil(F.col("_size") / SUBTREE)
        levels.append(stored(rows.select("_tree", F.col("_above").alias("_place"), size.alias("_size"), F.col(f"_{LEVELS}")[0].alias("_digest")), "level"))
    return levels


def way_up(at: str) -> str:
    """SQL for the digests left and right of a member of a subtree, at position ``at``, and of each node above it there."""
    steps = []
    for k in range(LEVELS):
        node = f"cast({at} div {FANOUT**k} as int)"
        left = f"array_join(slice(_{k}, {node} - {node} % {FANOUT} + 1, {node} % {FANOUT}), '')"
        right = f"array_join(slice(_{k}, {node} + 2, {FANOUT - 1} - {node} % {FANOUT}), '')"
        steps.append(f"if(_size > {FANOUT**k}, named_struct('left', {left}, 'right', {right}), null)")
    return f"filter(array({', '.join(steps)}), step -> step is not null)"


def with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its proof. ``tops`` gives the proof of each tree's last node, and columns that hold for the whole tree."""
    above = tops.withColumn("_place", F.lit(0).cast("bigint"))
    for level in levels[-2::-1] if len(levels) > 1 else levels:
        rows = subtrees(level).join(above.withColumnRenamed("_place", "_above"), ["_tree", "_above"])
        kept = [c for c in above.columns if c not in ("_place", "_proof", "_tree")]
        rows = rows.select("*", F.posexplode("_members").alias("_at", "_member"))
        rows = rows.select("_tree", *kept, "_member.*", F.concat(F.expr(way_up("_at")), "_proof").alias("_proof"))
        above = rows if level is levels[0] else stored(rows.drop("_digest"), "proofs")
    return above


def prove_rows(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """Add ``subroot`` (the root of the row's group), ``root`` (that of all groups) and ``proof`` to every row.

    ``digest`` names the column with a row's own digest, such as ``row_digest`` gives. Within a group rows stand
    by ``order``, null first, and rows that share it by digest, so that repeated rows each have a place and proof.
    Groups stand by the bytes of their text, null first. ``proof`` lists, from the row up, the joined digests to the
    left and right of each node; ``fold`` leads from there to ``root``. An empty table has no rows and no root. Columns named like
    the results are replaced; columns must be sortable, so maps are not allowed.
    """
    given = F.struct(*[c for c in rows.columns if c not in ("subroot", "root", "proof")])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # The last part of the order tells equal rows apart; it is written with them, so every later read sees the same.
    leaves = stored(rows.select(tree.alias("_tree"), F.struct(F.col(order).alias("a"), F.col(digest).alias("b"), F.monotonically_increasing_id().alias("c")).alias("_order"),
                                F.col(digest).alias("_digest"), given.alias("_given")), "digests")
    levels = written_levels(leaves_in_order(leaves))
    groups = levels[-1].select(F.lit("").alias("_tree"), F.col("_tree").alias("_order"), "_digest", F.struct(F.col("_tree").alias("name"), F.col("_digest").alias("subroot")).alias("_group"))
    above = written_levels(leaves_in_order(groups))
    steps = F.array().cast("array<struct<left:string,right:string>>")
    top = above[-1].select("_tree", F.col("_digest").alias("root"), steps.alias("_proof"))
    tops = with_proofs(above, top).select(F.col("_group.name").alias("_tree"), "_group.subroot", "root", "_proof")
    return with_proofs(levels, stored(tops, "groups")).select("_given.*", "subroot", "root", F.col("_proof").alias("proof"))

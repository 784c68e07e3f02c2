"""Intermediate tables in the shared folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.session import scratch_path


#: A key with no more rows than this is never split.
FEW = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and return a reader of it.

    Spark then knows the table's true size, by which it decides whether a join broadcasts it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def busy_keys(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and ``parts`` for keys that hold over a ten-thousandth of ``rows``, a stored table.

    There are fewer than ten thousand such keys whatever the input, so joins may broadcast them.
    """
    most = max(FEW, rows.count() // 10_000)
    return rows.groupBy(key).count().where(F.col("count") > most).select(key, F.ceil(F.col("count") / most).cast("int").alias("parts"))


def in_one_part(rows: DataFrame, key: str, busy: DataFrame, part: str) -> DataFrame:
    """Deal the rows of each busy key to its parts, by their contents; all others are in part 0.

    Rows without a key match nothing, so they are dealt to many parts.
    """
    parts = F.when(F.col(key).isNull(), 1000).otherwise(F.col("parts"))
    dealt = F.pmod(F.xxhash64(*rows.columns), parts.cast("bigint")).cast("int")
    return rows.join(F.broadcast(busy), key, "left").select(*rows.columns, F.coalesce(dealt, F.lit(0)).alias(part))


def in_all_parts(rows: DataFrame, key: str, busy: DataFrame, part: str) -> DataFrame:
    """Copy what is joined to a busy key to each of its parts."""
    parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    return rows.join(F.broadcast(busy), key, "left").select(*rows.columns, F.explode(parts).alias(part))


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Give every row a ``doc_id`` that no other row has; the given one moves to ``_given_id``.

    New ids follow the order of the given ones. Rows that share an id stay in the order in which they are
    read, and rows without one come last. Ids that are all different and not null stay as they are; else
    the rows are stored with their new ids, so that every later use sees the same ones.
    """
    rows = docs.withColumn("_given_id", F.col("doc_id"))
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return rows
    ordered = rows.withColumn("_read", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "_read").drop("_read")
    return stored(ordered.withColumn("doc_id", F.monotonically_increasing_id()), "rows")


def with_given_ids(rows: DataFrame) -> DataFrame:
    """Put the ids back that ``with_own_ids`` replaced."""
    return rows.withColumn("doc_id", F.col("_given_id")).drop("_given_id")

"""Find benchmark items in documents by a prefix-filtered set join, with column functions alone.

An item is a set of windows, each a run of words. A document that contains a window contains its rarest
word, so only that one is joined. What it finds must have room for the window around it, and is then
compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import stored

#: All ASCII characters but digits and small letters part words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """The text's words in order, with A-Z lower-cased; null gives none."""
    value = F.coalesce(F.col(text), F.lit(""))
    # lower() is fast but changes other scripts too, so it serves plain ASCII only.
    plain = F.octet_length(value) == F.char_length(value)
    low = F.when(plain, F.lower(value)).otherwise(F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.array_remove(F.split(low, BETWEEN_WORDS), "")


def free_name(name: str, df: DataFrame) -> str:
    """``name``, with as many underscores before it as no column of ``df`` has."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``window`` (an array of ``size`` words, or all of a shorter item's) and ``items``, the ids that have it."""
    n = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1)))
    return (
        items.select(F.col("item_id"), words_of("text").alias("words")).where(n > 0)
        .select("item_id", F.explode(F.transform(starts, lambda k: F.slice("words", k, size))).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("items"))
    )


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``word``, the window's rarest in all of ``docs``, and ``at``, its place; windows with a word that no document has are dropped."""
    words = stored(windows.select(F.explode("window").alias("word")).distinct(), "vocabulary")
    known = docs.select(F.explode(words_of("text")).alias("word")).join(words, "word").groupBy("word").agg(F.count("*").alias("rows"))
    counts = windows.select("window", F.posexplode("window").alias("at", "word")).join(known, "word", "left")
    rarest = counts.groupBy("window").agg(
        F.min(F.struct("rows", "word", "at")).alias("rarest"), F.bool_and(F.col("rows").isNotNull()).alias("possible")
    )
    return windows.join(rarest.where("possible"), "window").select("window", "items", "rarest.word", "rarest.at")


def find_items(docs: DataFrame, items: DataFrame, size: int = 13, share: tuple[int, int] = (1, 20)) -> DataFrame:
    """Add to each document how much of it is benchmark text.

    New columns: n_words; n_hit, words inside a run of ``size`` words that an item (item_id, text) has too,
    or inside a whole shorter item; n_items, the items with such runs; items, their ids sorted as text;
    contaminated, whether hits make up at least ``share`` (part, whole) of the words. Texts that are null
    or without words have no hits, and items without words or id are found nowhere or not named. Columns
    of ``docs`` with these names are replaced. doc_id must be unique and not null.
    """
    part, whole = share
    kept = docs.drop("n_words", "n_hit", "n_items", "items", "contaminated")
    anchors = stored(rarest_words(stored(item_windows(items, size), "windows"), docs), "anchors")
    start = F.col("pos") - F.col("at")
    room = (start >= 0) & (start + F.size("window") <= F.col("n"))
    found = stored(
        docs.select("doc_id", words_of("text").alias("words")).select("doc_id", F.size("words").alias("n"), F.posexplode("words").alias("pos", "word"))
        .join(anchors, "word").where(room)
        .groupBy("doc_id").agg(F.collect_list(F.struct(start.alias("start"), "window", "items")).alias("found")),
        "found",
    )
    places, text, hits = (free_name(name, kept) for name in ("found", "words", "hits"))
    exact = F.filter(places, lambda x: F.slice(text, x["start"] + 1, F.size(x["window"])) == x["window"])
    covered = F.flatten(F.transform(hits, lambda x: F.sequence(x["start"], x["start"] + F.size(x["window"]) - 1)))
    names = F.transform(F.flatten(F.transform(hits, lambda x: x["items"])), lambda x: x.cast("string"))
    nothing = F.array().cast("array<string>")
    return (
        # What was found repeats the items' words, so its compressed size says little about its size in memory: never broadcast it.
        kept.join(found.withColumnRenamed("found", places).hint("merge"), "doc_id", "left").withColumn(text, words_of("text"))
        .withColumns({"n_words": F.size(text).cast("bigint"), hits: exact}).drop(text, places)
        .withColumns({
            "n_hit": F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("bigint"),
            "items": F.coalesce(F.array_sort(F.array_distinct(names)), nothing),
        })
        .withColumns({
            "n_items": F.size("items").cast("bigint"),
            "contaminated": (F.col("n_hit") > 0) & (F.col("n_hit") * whole >= F.col("n_words") * part),
        }).drop(hits)
    )

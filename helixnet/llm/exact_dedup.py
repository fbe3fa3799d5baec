"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size. The distinct blocks are sorted, and each gets an
integer name. Then adjacent names are paired, distinct pairs are sorted and named in turn, and
so on until one name is left for each text. Two texts of equally many blocks have the same name
exactly if they are equal: names stand for contents, not for hashes of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixnet.llm.text import ascii_lower
from helixnet.session import cut_lineage

BLOCK = 1 << 14


def normalised(text: Column) -> Column:
    """The form in which texts are compared: A-Z lower-cased, null as the empty text."""
    return ascii_lower(F.coalesce(text.cast("string"), F.lit("")))


def _named(distinct: DataFrame, order: list[str]) -> DataFrame:
    """``distinct`` rows plus ``name``, an integer for each: its partition, then its place in sorted order there."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def name_blocks(blocks: DataFrame, weigh: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """``blocks`` with ``name`` in place of ``block``: equal names exactly for equal blocks. Repeated rows are merged.

    Blocks are shuffled once, after each task has dropped its repeats, to be sorted and named.
    The names go back to the rows over a short hash (``weigh``); only where different blocks
    share a hash do the blocks themselves decide, so a poor hash costs time and not correctness.
    """
    hashed = blocks.withColumn("hash", weigh("block"))
    names = cut_lineage(_named(hashed.select("hash", "block").distinct(), ["hash", "block"]).drop("block"))
    # Stored, so that the join can split the rows of a very common block.
    by_hash = cut_lineage(names.groupBy("hash").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("contents")))
    named = hashed.drop("block").distinct().join(by_hash.filter("contents = 1"), "hash").drop("hash", "contents")
    shared = by_hash.filter("contents > 1").select("hash")
    if shared.isEmpty():
        return named
    clashing = hashed.join(shared, "hash", "left_semi").drop("hash")
    exact = cut_lineage(_named(clashing.select("block").distinct(), ["block"]))
    # Below 0, where no other name is.
    return named.unionByName(clashing.join(exact.withColumn("name", -1 - F.col("name")), "block").drop("block").distinct())


def name_texts(texts: DataFrame, keys: list[str], weigh: Callable[[str], Column] = F.xxhash64, size: int = BLOCK) -> DataFrame:
    """(``keys``, blocks, name) for the distinct ``keys`` of ``texts``: (blocks, name) is equal exactly for equal ``text``.

    ``keys`` must determine ``text`` and hold no null.
    """
    last = F.greatest(F.length("text") - 1, F.lit(0))
    cut = F.transform(F.sequence(F.lit(0), last, F.lit(size)), lambda start: F.substring("text", start + 1, F.lit(size)))
    blocks = texts.select(*keys, F.floor(last / size).cast("int").alias("blocks"), F.posexplode(cut).alias("place", "block")) \
        .withColumn("blocks", F.col("blocks") + 1)
    level = cut_lineage(name_blocks(blocks, weigh))
    done, width = level.filter("blocks = 1").select(*keys, "blocks", "name"), 1
    left = level.filter("blocks > 1")
    while not left.isEmpty():
        # A last name without a partner is paired with the smallest integer, which names nothing.
        pairs = cut_lineage(left.groupBy(*keys, "blocks", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-(1 << 63))).alias("b")))
        names = cut_lineage(_named(pairs.select("a", "b").distinct(), ["a", "b"]))
        level = cut_lineage(pairs.join(names, ["a", "b"]).drop("a", "b"))
        width *= 2
        done = done.unionByName(level.filter(F.col("blocks") <= width).select(*keys, "blocks", "name"))
        left = level.filter(F.col("blocks") > width)
    return done


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty. Of equal
    texts the document with the largest key stays. Rows that repeat both key and text are one
    document. A null key is smaller than any other. An empty table gives no rows.
    """
    texts = docs.select(F.col(key).alias("_key"), normalised(F.col(text)).alias("text")).select(
        F.struct("_key").alias("key"), F.sha2(F.encode("text", "UTF-8"), 256).alias("sha"), "text")
    named = name_texts(texts, ["key", "sha"])
    # Stored first, so that the join deals out both sides anew and can split a very large group.
    groups = cut_lineage(named.groupBy("blocks", "name").agg(F.max("key").alias("keep"), F.count(F.lit(1)).alias("group_size")))
    return named.join(groups, ["blocks", "name"]).select(
        F.col("key._key").alias(key), F.col("keep._key").alias("keep_id"), "group_size", (F.col("key") == F.col("keep")).alias("kept"),
        F.col("sha").alias("text_sha256"))

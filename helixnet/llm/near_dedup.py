"""Near duplicates by SimHash: 64-bit fingerprints of word shingles that differ in a few bits.

Fingerprints that differ in at most d bits differ in at most d of their 8 bytes, so at least
8 - d bytes are equal at their position. An inverted index over positional bytes finds the
candidates: a list for a single byte would hold a 256th of the corpus, so lists are kept for
byte sets that any pair within reach must share. For each candidate pair the shared positional
bytes are tallied, pairs below the guaranteed minimum are dropped, and the rest are verified
bit by bit.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixnet.llm.text import map_texts
from helixnet.operators.graph import connected_components
from helixnet.session import cut_lineage

SEED = 42
PART = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text: bit b is set if more than half the shingle hashes have it.

    Words are runs without ASCII white space, A-Z lower-cased. Fewer words than ``shingle``
    form one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(shingle, len(words))
    last = len(words) - span + 1
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, last, PART):
        part = slice(i, min(last, i + PART))
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[part].tolist(), ends[span - 1:][part].tolist())]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > last).view(">i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), shingle: int = 3) -> DataFrame:
    """``keep`` columns of every row plus ``fp``, the text's SimHash (null and blank texts: 0)."""
    return map_texts(docs, text, keep, "fp long", lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())])


def _mask(positions: tuple[int, ...]) -> int:
    value = sum(0xFF << (8 * p) for p in positions)
    return value - (1 << 64) if value >= 1 << 63 else value


def _shared_bytes(a: Column, b: Column) -> Column:
    """How many of the 8 byte positions hold the same byte."""
    different = a.bitwiseXOR(b)
    return reduce(lambda x, y: x + y, [F.when(different.bitwiseAND(F.lit(_mask((p,)))) == 0, 1).otherwise(0) for p in range(8)])


def fingerprint_links(prints: DataFrame, max_bits: int = 2, longest_list: int = 64) -> DataFrame:
    """Links (src, dst) that join all distinct fingerprints ``fp`` within ``max_bits`` (0 to 2) into their components.

    The 8 positions form 4 pairs of bytes; with at most 2 differing bits, 2 pairs are equal, so
    the index has a list for every choice of 2 pairs. Lists of up to ``longest_list``
    fingerprints give all their pairs, which are tallied and verified. A longer list would give
    a quadratic number of pairs. There, two fingerprints are within 2 bits exactly if changing at
    most one bit of each can make them equal, so each meets the others at its one-bit
    variants, and links to the smallest fingerprint found there.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    blocks = [(0, 1), (2, 3), (4, 5), (6, 7)]
    choices = [a + b for a, b in combinations(blocks, 2)]
    lists = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(_mask(c))).alias("bytes"))
                                for i, c in enumerate(choices)]))
    index = prints.select("fp", lists.alias("l")).select("fp", "l.choice", "l.bytes")
    sizes = index.groupBy("choice", "bytes").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    index = cut_lineage(index.join(sizes, ["choice", "bytes"]))

    short = index.filter(F.col("size") <= longest_list)
    pairs = short.select("choice", "bytes", F.col("fp").alias("src")) \
        .join(short.select("choice", "bytes", F.col("fp").alias("dst")), ["choice", "bytes"]).filter("src < dst")
    near = pairs.filter(_shared_bytes(F.col("src"), F.col("dst")) >= 8 - max_bits) \
        .filter(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits).select("src", "dst")

    long = index.filter(F.col("size") > longest_list)
    if max_bits == 0 or long.isEmpty():
        return near.distinct()
    # The bits outside the list's own bytes; those inside are equal already.
    flips = F.coalesce(*[F.when(F.col("choice") == i, F.array(F.lit(0), *[
        F.lit(_signed(1 << bit)) for bit in range(64) if bit // 8 not in c])) for i, c in enumerate(choices)])
    if max_bits == 2:
        meeting = long.select("fp", "choice", F.explode(flips).alias("flip")) \
            .select("fp", "choice", F.col("fp").bitwiseXOR(F.col("flip")).alias("at"))
        hubs = meeting.groupBy("choice", "at").agg(F.min("fp").alias("dst"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        hubbed = meeting.join(hubs, ["choice", "at"]).filter("fp != dst").select(F.col("fp").alias("src"), "dst")
    else:
        # One bit apart: the variant is itself a fingerprint of the list.
        hubbed = long.select("fp", "choice", F.explode(flips).alias("flip")).filter("flip != 0") \
            .select(F.col("fp").alias("src"), "choice", F.col("fp").bitwiseXOR(F.col("flip")).alias("dst")) \
            .join(long.select(F.col("fp").alias("dst"), "choice"), ["choice", "dst"], "left_semi").select("src", "dst")
    return near.unionByName(hubbed).distinct()


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest key reachable over links, its own included. Texts without
    words share fingerprint 0 and are linked like any others. Rows that repeat a key each
    count; a null key is never the smallest unless its whole component has null keys. An empty
    table gives no rows.
    """
    prints = cut_lineage(fingerprints(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text", ("_key",), shingle))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("_key").alias("smallest")))
    links = fingerprint_links(distinct.select("fp"), max_bits)
    groups = connected_components(docs.sparkSession, distinct.select(F.col("fp").alias("id")), links)
    named = distinct.join(groups.withColumnRenamed("id", "fp"), "fp")
    # Both are stored, so that the joins can split a very large component and the copies of a very common text.
    smallest = cut_lineage(named.groupBy("component_id").agg(F.min("smallest").alias("first")))
    named = cut_lineage(named.join(smallest, "component_id").select("fp", "first"))
    return prints.join(named, "fp").select(F.col("_key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                           F.col("first").alias("component_id"))

"""Mixing sources to target weights by temperature.

A source's natural weight is its share of all tokens. Raising the shares to an exponent below 1
and normalising again flattens the mixture. The exponent is bisected until the mixture has a
target entropy, or until no source has to be repeated more than a limit. The weights are then
realised within a token budget: every source's documents are dealt into blocks, each pass over
a source takes its blocks in a new random order, and the last pass ends where the budget does.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixnet.session import cut_lineage

# Exponents tried in one job: each job narrows the interval by this factor.
PARTS = 32
PRECISION = 1e-9
BLOCK_TOKENS = 1_000_000


# Scripts written without spaces: Thai to Burmese, Khmer, and Chinese and Japanese characters.
UNSPACED = r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{2FDF}\x{3001}-\x{312F}\x{31A0}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"


def word_count(text: Column) -> Column:
    """Words of a text, 1 at least: the measure of tokens used here.

    A word is a run without white space; in scripts that put none between words, every character counts.
    """
    words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(rf"[^\s{UNSPACED}]+|[{UNSPACED}]"))
    return F.greatest(words, F.lit(1)).cast("long")


def _mixtures(sources: DataFrame, exponents: list[float], budget: int | None) -> list[tuple[float, float, float]]:
    """(exponent, entropy in nats, most passes over any source) of the mixture at every exponent."""
    each, total = F.col("power") / F.col("tokens"), F.sum("power")
    scale = 1 / F.min(each) if budget is None else F.lit(budget) / total
    rows = sources.select("tokens", F.explode(F.array(*map(F.lit, exponents))).alias("exponent")) \
        .withColumn("power", F.pow("tokens", "exponent")).groupBy("exponent") \
        .agg((F.log(total) - F.sum(F.col("power") * F.log("power")) / total).alias("entropy"), (F.max(each) * scale).alias("passes"))
    return [tuple(r) for r in rows.collect()]


def temperature(sources: DataFrame, budget: int | None = None, entropy: float | None = None, passes: float | None = None) -> float:
    """The exponent, from 0 (equal weights) to 1 (natural shares), that meets the targets.

    ``entropy`` is the share of the largest possible entropy to reach; the largest exponent that
    reaches it is taken. ``passes`` limits how often a source may be repeated, and wins where
    the two disagree. A target that no exponent meets gives the nearest end.
    """
    count = sources.count()

    def last(met: Callable[[float, float], bool]) -> float:
        """The largest exponent for which ``met`` holds, given that it fails from some exponent on."""
        low, high = 0.0, 1.0
        while high - low > PRECISION:
            tried = _mixtures(sources, [low + (high - low) * i / PARTS for i in range(PARTS + 1)], budget)
            good, bad = [x for x, h, n in tried if met(h, n)], [x for x, h, n in tried if not met(h, n)]
            if not good or not bad:
                return high if good else low
            low, high = max(good), min(bad)
        return low

    if count < 2:
        return 1.0
    exponent = 1.0 if entropy is None else last(lambda h, _: h >= entropy * math.log(count) - 1e-12)
    return exponent if passes is None else max(exponent, last(lambda _, n: n > passes))


def mix_sources(docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", budget: int | None = None,
                entropy: float | None = 0.95, passes: float | None = 2.0, seed: int = 0, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The documents to read, in which order: one row for every use of a document.

    Returns the key, ``source``, ``tokens``, ``weight`` (the source's share of the mixture),
    ``pass`` (from 0), ``turn`` (the block's place in that pass) and ``place`` (tokens of the block
    before the document). Without ``budget`` the mixture is as long as it takes to use every
    document at least once. With one, each source ends with the last document that fits its
    part. A null source is a source of its own, texts without words count as one token, and
    every repeated row is a document. An empty table gives no rows.
    """
    rows = cut_lineage(docs.select(F.col(key).alias("_key"), F.struct(F.col(source).alias("name")).alias("source"),
                                   word_count(F.col(text)).alias("tokens")))
    sources = cut_lineage(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    power = F.pow("tokens", F.lit(temperature(sources, budget, entropy, passes)))
    sums = sources.agg(F.sum(power), F.min(power / F.col("tokens"))).first()
    length = budget if budget is not None else (sums[0] or 0) / (sums[1] or 1)
    weight = power / F.lit(float(sums[0] or 1))
    # A hair more, so that rounding doesn't cost a source its last document.
    uses = weight * F.lit(float(length)) / F.col("tokens") + 1e-9
    plan = sources.select("source", weight.alias("weight"), F.floor(uses).alias("full"), ((uses - F.floor(uses)) * F.col("tokens")).alias("rest"),
                          F.ceil(F.col("tokens") / block_tokens).alias("blocks"))

    chance = F.xxhash64(F.lit(seed), "_key")
    dealt = rows.join(plan.select("source", "blocks"), "source").select("_key", "source", "tokens", chance.alias("chance"),
                                                                      F.pmod(chance, "blocks").alias("block"))
    # By block from here on: else the join's partitions, one for each source, would be used again.
    dealt = dealt.repartition("source", "block")
    blocks = dealt.groupBy("source", "block").agg(F.sum("tokens").alias("size")).join(plan.drop("blocks"), "source") \
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), "full")))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block")
    before = F.sum("size").over(order) - F.col("size")
    blocks = blocks.select("source", "block", "weight", "pass", F.row_number().over(order).alias("turn"),
                           F.when(F.col("pass") < F.col("full"), F.col("size")).otherwise(F.least(F.col("rest") - before, "size")).alias("room")) \
        .filter("room > 0")

    inside = Window.partitionBy("source", "block").orderBy("chance", "_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn("place", F.sum("tokens").over(inside) - F.col("tokens"))
    return placed.join(blocks, ["source", "block"]).filter(F.col("place") + F.col("tokens") <= F.col("room")).select(
        F.col("_key").alias(key), F.col("source.name").alias("source"), "tokens", "weight", "pass", "turn", "place")

"""Graph jobs on the follow edges: seeded suggestions and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixnet.operators.network import known_edges
from helixnet.operators.ordering import global_positions
from helixnet.session import cut_lineage


def ring_positions(ids: DataFrame, seed: int) -> DataFrame:
    """Place every id on a seeded random ring: (id, pos) with pos = 0..N-1."""
    keyed = ids.select("id", F.xxhash64(F.lit(seed), F.col("id")).alias("_h"))
    return global_positions(keyed, ["_h", "id"]).select("id", "pos")


def follow_suggestions(researchers: DataFrame, follows: DataFrame, seed: int = 0, n: int = 5) -> DataFrame:
    """Exactly min(n, candidates) seeded random non-followed researchers per researcher.

    Each viewer walks the seeded ring from its own position and looks at the next
    n + (number it follows) positions: at most that many are followed, so at least n
    candidates remain whenever n exist. Work is linear in researchers plus edges.
    """
    ids = researchers.select("id").distinct()
    positions = ring_positions(ids, seed)
    total = positions.count()
    if total <= 1:
        return positions.select(F.col("id").alias("viewer_id"), F.col("id").alias("candidate_id")).limit(0)
    edges = known_edges(follows, researchers).filter(F.col("follower_id") != F.col("followed_id")).dropDuplicates()
    degree = edges.groupBy(F.col("follower_id").alias("id")).agg(F.count(F.lit(1)).alias("_deg"))
    walk = (positions.join(degree, "id", "left")
            .select(F.col("id").alias("viewer_id"), "pos",
                    F.least(F.lit(total - 1), F.lit(n) + F.coalesce("_deg", F.lit(0))).alias("_steps")))
    steps = walk.select("viewer_id", F.explode(F.sequence(F.lit(1), F.col("_steps"))).alias("step"), "pos") \
        .select("viewer_id", "step", F.pmod(F.col("pos") + F.col("step"), F.lit(total)).alias("pos"))
    seen = steps.join(positions.withColumnRenamed("id", "candidate_id"), "pos").select("viewer_id", "candidate_id", "step")
    open_ = seen.join(edges.select(F.col("follower_id").alias("viewer_id"), F.col("followed_id").alias("candidate_id")),
                      ["viewer_id", "candidate_id"], "left_anti")
    w = Window.partitionBy("viewer_id").orderBy("step")
    return open_.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).select("viewer_id", "candidate_id")


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component_id = smallest id of its component) for undirected ``edges`` (src, dst) over ``nodes``.

    Alternating large-star and small-star steps (Kiveris et al., Connected Components in
    MapReduce and Beyond, 2014): each step re-links a node's neighbours to the smallest node it
    sees, so whole branches move at once and a chain of n nodes takes O(log^2 n) rounds. Rounds
    repeat until every component is a star around its smallest node. Edges are checkpointed
    each round, so lineage stays one round long.
    """
    links = cut_lineage(edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
                        .filter("hi != lo").distinct())
    while not _all_stars(links):
        # Large star: every node links its larger neighbours to its smallest neighbour.
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")) \
            .unionByName(links.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        # Stored, here and below, so that the join can split the links of a node with very many.
        least = cut_lineage(both.groupBy("node").agg(F.min("other").alias("least")))
        links = both.filter("other > node").join(least, "node") \
            .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo")).distinct()
        links = cut_lineage(links)
        # Small star: every node links itself and its smaller neighbours to the smallest of them.
        least = cut_lineage(links.groupBy("hi").agg(F.min("lo").alias("least")))
        moved = links.join(least, "hi").filter("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        links = cut_lineage(moved.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct())
    return nodes.select("id").join(links.select(F.col("hi").alias("id"), "lo"), "id", "left") \
        .select("id", F.coalesce("lo", "id").alias("component_id"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node links to one smaller node at most, and no node both links and is linked to."""
    ends = links.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .unionByName(links.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")) \
        .filter((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def follow_components(spark: SparkSession, researchers: DataFrame, follows: DataFrame) -> DataFrame:
    edges = known_edges(follows, researchers).select(F.col("follower_id").alias("src"), F.col("followed_id").alias("dst"))
    return connected_components(spark, researchers.select("id"), edges)


def influence(researchers: DataFrame, follows: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """(id, score): each researcher's standing, where being followed by well-followed researchers counts more.

    Everyone hands ``damping`` of their standing in equal parts to those they follow; the rest, and the
    standing of those who follow nobody, is shared out evenly. As even shares scale all scores alike,
    the scores are proportional to the sum of what one unit per researcher becomes when it is handed on
    again and again. Rounds end when all further ones together can't raise any score by more than
    ``tolerance`` of itself.
    """
    edges = known_edges(follows, researchers).filter("follower_id != followed_id").distinct()
    out = edges.groupBy("follower_id").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    shares = cut_lineage(edges.join(out, "follower_id"))
    state = researchers.select("id", F.lit(1.0).alias("score"), F.lit(1.0).alias("passed")).distinct()
    left = 1.0
    while left > tolerance:
        handed = shares.join(state.select(F.col("id").alias("follower_id"), "passed").filter("passed > 0"), "follower_id") \
            .select(F.col("followed_id").alias("id"), F.lit(0.0).alias("score"), F.lit(0.0).alias("passed"), (F.col("passed") * F.col("share")).alias("got"))
        state = cut_lineage(state.withColumn("got", F.lit(0.0)).unionByName(handed).groupBy("id").agg(
            F.sum(F.col("score") + F.col("got")).alias("score"), F.sum("passed").alias("before"), F.sum("got").alias("passed")))
        total, part, growth = state.agg(
            F.sum("passed"), F.max(F.col("passed") / F.col("score")),
            F.max(F.when(F.col("passed") > 0, F.coalesce(F.try_divide("passed", "before"), F.lit(float("inf")))).otherwise(0.0))).first()
        # Two bounds on what is still to come: all of it to one researcher, or this round's gain shrinking by the same factor.
        left = (total or 0.0) * damping / (1 - damping)
        if growth is not None and growth < 1:
            left = min(left, part * growth / (1 - growth))
        state = state.drop("before")
    whole = state.agg(F.sum("score")).first()[0]
    return state.select("id", (F.col("score") / F.lit(whole)).alias("score"))

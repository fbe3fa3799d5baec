"""Snapshot maintenance: each job turns (snapshot, changes) into a new snapshot."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixnet.functions.genes import panther_suffix
from helixnet.functions.payloads import json_long, json_member
from helixnet.functions.rules import is_blank, too_long
from helixnet.operators.ordering import global_positions
from helixnet.operators.quality import BODY_LIMIT
from helixnet.session import cut_lineage

ANNOTATION_VALUES = ("panther_id", "tigrfam_id", "wikigene_name", "gene_description")
# Hash slots that tell which catalog rows a batch of requests can reach. They are broadcast, so their number is fixed.
KEY_SLOTS = 1 << 20


# ---------------------------------------------------------------- profile markers


def advance_markers(researchers: DataFrame, activity: DataFrame) -> DataFrame:
    """Move last_seen and last_message_read_time forward from the request log, never backward.

    The log is reduced to one row per researcher (partially aggregated) before the join.
    """
    latest = activity.groupBy(F.col("researcher_id").alias("id")).agg(
        F.max("ts").alias("_seen"), F.max(F.when(F.col("kind") == "inbox_read", F.col("ts"))).alias("_read"))
    joined = researchers.join(latest, "id", "left")
    return joined.select(*[c for c in researchers.columns if c not in ("last_seen", "last_message_read_time")],
                         F.greatest("last_seen", "_seen").alias("last_seen"),
                         F.greatest("last_message_read_time", "_read").alias("last_message_read_time"))


# ---------------------------------------------------------------- follow edges


def follow_requests(activity: DataFrame) -> DataFrame:
    """Follow and unfollow requests, each id once."""
    return (activity.filter(F.col("kind").isin("follow", "unfollow")).dropDuplicates(["id"])
            .select("id", "ts", "kind", F.col("researcher_id").alias("follower_id"), F.col("target_id").alias("followed_id")))


def screen_follow_requests(requests: DataFrame, researchers: DataFrame) -> DataFrame:
    """Requests with ``refusal``: NULL when valid, else why the follow does nothing."""
    ids = researchers.select("id")
    r = (requests.join(ids.select(F.col("id").alias("follower_id"), F.lit(True).alias("_a")), "follower_id", "left")
         .join(ids.select(F.col("id").alias("followed_id"), F.lit(True).alias("_b")), "followed_id", "left"))
    follow = F.col("kind") == "follow"
    refusal = (F.when(F.col("followed_id").isNull(), F.lit("missing_target"))
               .when(follow & (F.col("follower_id") == F.col("followed_id")), F.lit("self_follow"))
               .when(follow & (F.col("_a").isNull() | F.col("_b").isNull()), F.lit("unknown_researcher")))
    return r.select("id", "ts", "kind", "follower_id", "followed_id", refusal.alias("refusal"))


def apply_follow_requests(follows: DataFrame, screened: DataFrame) -> DataFrame:
    """Final edges: per pair the last valid request by (ts, id) decides; other pairs keep their state."""
    decided = (screened.filter(F.col("refusal").isNull())
               .groupBy("follower_id", "followed_id")
               .agg(F.max(F.struct("ts", "id", (F.col("kind") == "follow").alias("on"))).alias("_last")))
    start = follows.select("follower_id", "followed_id").dropDuplicates()
    kept = start.join(decided, ["follower_id", "followed_id"], "left_anti")
    return kept.unionByName(decided.filter(F.col("_last.on")).select("follower_id", "followed_id"))


# ---------------------------------------------------------------- posts


def post_adds(change_log: DataFrame) -> DataFrame:
    """New-post requests, each seq once: seq, id, body, language, researcher_id, timestamp."""
    _, body = json_member(F.col("fields_json"), "body")
    _, language = json_member(F.col("fields_json"), "language")
    return (change_log.filter((F.col("entity") == "post") & (F.col("op") == "add")).dropDuplicates(["seq"])
            .select("seq", F.col("post_id").alias("id"), body.alias("body"), language.alias("language"),
                    json_long(F.col("fields_json"), "researcher_id").alias("researcher_id"), F.col("ts").alias("timestamp")))


def screen_post_adds(posts: DataFrame, researchers: DataFrame, adds: DataFrame) -> DataFrame:
    """Adds with ``refusal`` (NULL when accepted): blank, too long, unknown author, or id taken."""
    known = researchers.select(F.col("id").alias("researcher_id"), F.lit(True).alias("_author"))
    stored = posts.select("id", F.lit(True).alias("_stored"))
    a = adds.join(known, "researcher_id", "left").join(stored, "id", "left")
    first_ok = Window.partitionBy("id").orderBy("seq")
    base_refusal = (F.when(is_blank(F.col("body")), F.lit("blank_body"))
                    .when(too_long(F.col("body"), BODY_LIMIT), F.lit("body_too_long"))
                    .when(F.col("_author").isNull(), F.lit("unknown_author"))
                    .when(F.col("id").isNull(), F.lit("missing_id"))
                    .when(F.col("_stored").isNotNull(), F.lit("duplicate_id")))
    a = a.withColumn("_base", base_refusal)
    earlier_ok = F.count_if(F.col("_base").isNull()).over(first_ok.rowsBetween(Window.unboundedPreceding, -1))
    return a.select("seq", "id", "body", "language", "researcher_id", "timestamp",
                    F.coalesce("_base", F.when(earlier_ok > 0, F.lit("duplicate_id"))).alias("refusal"))


def append_posts(posts: DataFrame, screened: DataFrame) -> DataFrame:
    accepted = screened.filter(F.col("refusal").isNull()).select("id", "body", "language", "timestamp", "researcher_id")
    return posts.select("id", "body", "language", "timestamp", "researcher_id").unionByName(accepted)


# ---------------------------------------------------------------- annotation upserts


def annotation_requests(change_log: DataFrame) -> DataFrame:
    """Annotation change requests, each seq once, with the six fields (absent = NULL)."""
    cols = ["seq", "ts"]
    for f in ("gene_stable_id", "hgnc_id") + ANNOTATION_VALUES:
        _, value = json_member(F.col("fields_json"), f)
        if f == "hgnc_id":
            value = F.when(~is_blank(value), value)
        cols.append(value.alias(f))
    return change_log.filter(F.col("entity") == "annotation").dropDuplicates(["seq"]).select(*cols)


def _differs(a: Callable[[str], Column], b: Callable[[str], Column]) -> Column:
    return reduce(or_, [~a(c).eqNullSafe(b(c)) for c in ANNOTATION_VALUES])


def upsert_annotations(catalog: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply requests in seq order as upserts on (gene_stable_id, hgnc_id-or-both-NULL).

    Requests without a gene_stable_id are refused. The others only interact within their key,
    and after a key's first request all its rows hold the same four values. So the first
    request changes the catalog rows that differ from it, and a later one changes all of them
    if it differs from the request before it. The catalog meets one row per key, once.

    Only catalog rows whose key shares a hash slot with a requested key are shuffled for that;
    no request can match the others, which go into the new catalog as they are.

    ``catalog`` has the six annotation columns plus id, created_at and updated_at, which moves
    to the time of the last request that changed the row. Returns (report, new catalog):
    report rows are (seq, gene_stable_id, hgnc_id, action, matched).
    """
    blank = is_blank(F.col("gene_stable_id"))
    key = Window.partitionBy("gene_stable_id", "hgnc_id").orderBy("seq")
    requests = requests.select("*", F.lag("seq").over(key).alias("_before"), F.first("seq").over(key).alias("_first_seq"),
                               *[F.lag(c).over(key).alias(f"_before_{c}") for c in ANNOTATION_VALUES])
    changes = F.col("_before").isNotNull() & _differs(F.col, lambda c: F.col(f"_before_{c}"))
    named = requests.filter(~blank).withColumn("_changes", changes)
    values = F.struct("seq", "ts", *ANNOTATION_VALUES)
    keys = cut_lineage(named.groupBy("gene_stable_id", "hgnc_id").agg(
        F.min(values).alias("first"), F.max(values).alias("last"), F.max_by("ts", F.when(F.col("_changes"), F.col("seq"))).alias("moved")))

    slot = F.pmod(F.xxhash64("gene_stable_id", "hgnc_id"), F.lit(KEY_SLOTS)).alias("_slot")
    slots = F.broadcast(keys.select(slot).distinct())
    slotted = catalog.select("*", slot)
    reachable = slotted.join(slots, "_slot", "left_semi").drop("_slot")
    others = slotted.join(slots, "_slot", "left_anti").drop("_slot")

    same_key = (F.col("c.gene_stable_id") == F.col("k.gene_stable_id")) & F.col("c.hgnc_id").eqNullSafe(F.col("k.hgnc_id"))
    met = cut_lineage(reachable.alias("c").join(keys.alias("k"), same_key, "left").select("c.*", "k.first", "k.last", "k.moved"))
    met = met.withColumn("_differs", F.col("first").isNotNull() & _differs(F.col, lambda c: F.col("first")[c]))
    hits = met.filter(F.col("first").isNotNull()).groupBy(F.col("first.seq").alias("_first_seq")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_differs").alias("_any"))

    is_first = F.col("_before").isNull()
    action = F.when(is_first & F.col("_rows").isNull(), "added") \
        .when(F.when(is_first, F.col("_any")).otherwise(F.col("_changes")), "updated").otherwise("unchanged")
    matched = F.coalesce("_rows", F.when(is_first, 0).otherwise(1)).cast("bigint")
    report = named.join(hits, "_first_seq", "left").select("seq", "gene_stable_id", "hgnc_id", action.alias("action"), matched.alias("matched")) \
        .unionByName(requests.filter(blank).select("seq", "gene_stable_id", "hgnc_id", F.lit("refused").alias("action"),
                                                   F.lit(0).cast("bigint").alias("matched")))

    updated = met.select(
        "id", "gene_stable_id", "hgnc_id", *[F.when(F.col("last").isNotNull(), F.col("last")[c]).otherwise(F.col(c)).alias(c) for c in ANNOTATION_VALUES],
        "created_at", F.coalesce("moved", F.when(F.col("_differs"), F.col("first.ts")), "updated_at").alias("updated_at"))
    new = keys.join(hits.select(F.col("_first_seq").alias("_hit")), F.col("first.seq") == F.col("_hit"), "left_anti")
    inserted = global_positions(new.withColumn("_seq", F.col("first.seq")), ["_seq"]).select(
        (F.col("pos") + 1 + (catalog.agg(F.max("id")).first()[0] or 0)).alias("id"), "gene_stable_id", "hgnc_id",
        *[F.col("last")[c].alias(c) for c in ANNOTATION_VALUES], F.col("first.ts").alias("created_at"),
        F.coalesce("moved", "first.ts").alias("updated_at"))
    return report, updated.unionByName(others.select(*updated.columns)).unionByName(inserted).withColumn("pid_suffix", panther_suffix(F.col("panther_id")))

"""The follow graph, feeds and per-researcher counts, over whole tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixnet.functions.identity import avatar_url
from helixnet.functions.times import iso_utc
from helixnet.operators.messaging import read_floor, unread_counts
from helixnet.operators.ordering import global_positions
from helixnet.operators.paging import all_pages, page_of_table, page_per_key, page_summary
from helixnet.session import cut_lineage


def union_all(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts)


def newest_first():
    return [F.col("timestamp").desc(), F.col("id").desc()]


def edge_set(follows: DataFrame) -> DataFrame:
    """The follow edges as a set: a repeated row is one edge."""
    return follows.select("follower_id", "followed_id").dropDuplicates()


def known_edges(follows: DataFrame, researchers: DataFrame) -> DataFrame:
    """Distinct edges whose both ends are researchers."""
    ids = researchers.select("id")
    return (edge_set(follows).join(ids.withColumnRenamed("id", "follower_id"), "follower_id", "left_semi")
            .join(ids.withColumnRenamed("id", "followed_id"), "followed_id", "left_semi")
            .select("follower_id", "followed_id"))


def _counts_by_id(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Sum per id over tagged parts: one shuffle for all counts, partially aggregated per task."""
    return union_all(parts).groupBy("id").agg(*[F.sum(n).alias(n) for n in names])


def _attach_counts(researchers: DataFrame, counts: DataFrame, names: list[str]) -> DataFrame:
    out = researchers.join(counts, "id", "left")
    return out.select(*researchers.columns, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def _tag(df: DataFrame, id_col: str, name: str, names: list[str]) -> DataFrame:
    return df.select(F.col(id_col).alias("id"), *[F.lit(1 if n == name else 0).cast("bigint").alias(n) for n in names])


def follow_degrees(researchers: DataFrame, follows: DataFrame) -> DataFrame:
    follows = edge_set(follows)
    names = ["followers", "following"]
    counts = _counts_by_id([_tag(follows, "followed_id", "followers", names),
                            _tag(follows, "follower_id", "following", names)], names)
    return _attach_counts(researchers.select("id"), counts, names)


def post_counts(researchers: DataFrame, posts: DataFrame) -> DataFrame:
    counts = posts.groupBy(F.col("researcher_id").alias("id")).agg(F.count(F.lit(1)).alias("posts"))
    return _attach_counts(researchers.select("id"), counts, ["posts"])


def researcher_profiles(researchers: DataFrame, posts: DataFrame, follows: DataFrame) -> DataFrame:
    """The public profile record: email left out, counts and avatar link added."""
    names = ["post_count", "follower_count", "following_count"]
    follows = edge_set(follows)
    counts = _counts_by_id([_tag(posts, "researcher_id", "post_count", names),
                            _tag(follows, "followed_id", "follower_count", names),
                            _tag(follows, "follower_id", "following_count", names)], names)
    base = researchers.select("id", "researcher_name", iso_utc(F.col("last_seen")).alias("last_seen"), "about_me",
                              avatar_url(F.col("email")).alias("avatar"))
    out = _attach_counts(base, counts, names)
    return out.select("id", "researcher_name", "last_seen", "about_me", *names, "avatar")


def avatar_urls(researchers: DataFrame, size: int = 128) -> DataFrame:
    return researchers.select("id", avatar_url(F.col("email"), size).alias("avatar"))


def follower_lists(researchers: DataFrame, follows: DataFrame) -> DataFrame:
    names = researchers.select(F.col("id").alias("follower_id"), F.col("researcher_name").alias("follower_name"))
    return (known_edges(follows, researchers).join(names, "follower_id")
            .select(F.col("followed_id").alias("researcher_id"), "follower_id", "follower_name"))


def message_pair_follow_flags(messages: DataFrame, follows: DataFrame) -> DataFrame:
    """Per (sender, recipient): message count (pre-aggregated) and whether the sender follows."""
    pairs = messages.groupBy("sender_id", "recipient_id").agg(F.count(F.lit(1)).alias("messages"))
    edges = edge_set(follows).select(F.col("follower_id").alias("sender_id"), F.col("followed_id").alias("recipient_id"),
                           F.lit(True).alias("_edge"))
    return (pairs.join(edges, ["sender_id", "recipient_id"], "left")
            .select("sender_id", "recipient_id", F.coalesce("_edge", F.lit(False)).alias("follows"), "messages"))


def mutual_follows(follows: DataFrame) -> DataFrame:
    e = edge_set(follows).filter(F.col("follower_id") != F.col("followed_id"))
    fwd = e.filter(F.col("follower_id") < F.col("followed_id")).select(F.col("follower_id").alias("a"),
                                                                          F.col("followed_id").alias("b"))
    back = e.filter(F.col("followed_id") < F.col("follower_id")).select(F.col("followed_id").alias("a"),
                                                                           F.col("follower_id").alias("b"))
    return fwd.join(back, ["a", "b"], "left_semi")


def friends_of_friends(follows: DataFrame) -> DataFrame:
    """Two-hop candidates with the number of distinct intermediates.

    The path join is the result's own size; AQE splits a hot intermediate's partition, and
    the per-pair count is partially aggregated before its shuffle.
    """
    e = edge_set(follows)
    first = e.select(F.col("follower_id").alias("viewer_id"), F.col("followed_id").alias("m"))
    second = e.select(F.col("follower_id").alias("m"), F.col("followed_id").alias("candidate_id"))
    paths = (first.join(second, "m")
             .filter((F.col("m") != F.col("viewer_id")) & (F.col("m") != F.col("candidate_id"))
                     & (F.col("candidate_id") != F.col("viewer_id"))))
    direct = e.select(F.col("follower_id").alias("viewer_id"), F.col("followed_id").alias("candidate_id"))
    return (paths.groupBy("viewer_id", "candidate_id").agg(F.count(F.lit(1)).alias("via"))
            .join(direct, ["viewer_id", "candidate_id"], "left_anti"))


def follow_candidate_counts(researchers: DataFrame, follows: DataFrame) -> DataFrame:
    """Researchers minus oneself minus those one follows (among researchers)."""
    followed = (known_edges(follows, researchers).filter(F.col("follower_id") != F.col("followed_id"))
                .groupBy(F.col("follower_id").alias("id")).agg(F.count(F.lit(1)).alias("n_followed")))
    n_all = researchers.count()
    ids = researchers.select("id").join(followed, "id", "left")
    return ids.select("id", (F.lit(n_all) - 1 - F.coalesce("n_followed", F.lit(0))).cast("bigint").alias("candidates"))


def home_feed(researchers: DataFrame, follows: DataFrame, posts: DataFrame, page: int = 1,
              size: int = 10) -> DataFrame:
    """Page ``page`` of every researcher's feed: own posts and followed authors' posts, newest first.

    Each author is first cut to their newest page*size posts (a post outside an author's
    top page*size can never reach any viewer's page), so the edge join grows with
    edges x page size, never with a hot author's whole history.
    """
    page = max(page, 1)
    viewers = researchers.select(F.col("id").alias("viewer_id"))
    pairs = (edge_set(follows).select(F.col("follower_id").alias("viewer_id"), F.col("followed_id").alias("author_id"))
             .join(viewers, "viewer_id", "left_semi")
             .unionByName(viewers.select("viewer_id", F.col("viewer_id").alias("author_id")))
             .dropDuplicates())
    newest = page_per_key(posts.select("id", "researcher_id", "timestamp"), "researcher_id", newest_first(),
                          1, page * size, "_author_rank")
    feed = pairs.join(newest.withColumnRenamed("researcher_id", "author_id"), "author_id")
    ranked = page_per_key(feed, "viewer_id", newest_first(), page, size)
    return ranked.select("viewer_id", F.col("rank").cast("int"), F.col("id").alias("post_id"))


def author_first_page(posts: DataFrame, size: int = 10) -> DataFrame:
    return (page_per_key(posts, "researcher_id", newest_first(), 1, size)
            .select("researcher_id", F.col("rank").cast("int"), F.col("id").alias("post_id")))


def directory_page(researchers: DataFrame, page: int = 2, size: int = 10) -> DataFrame:
    """One page of researchers by name (byte order), ties by id, with paging totals."""
    page = max(page, 1)
    order = [F.col("researcher_name").asc(), F.col("id").asc()]  # UTF-8 byte order
    rows = page_of_table(researchers.select("id", "researcher_name"), order, page, size)
    return page_summary(rows, researchers.count(), page, size).select(
        F.col("rank").cast("int"), "id", "researcher_name", "total_items", "total_pages", "has_next", "has_prev")


def activity_summary(researchers: DataFrame, posts: DataFrame, messages: DataFrame, runs: DataFrame,
                     activity: DataFrame) -> DataFrame:
    """One row per researcher: posts, sent, received, runs and the last request time, from one shuffle."""
    names = ["posts", "sent", "received", "runs"]
    none = F.lit(None).cast("timestamp").alias("last_event")
    parts = [_tag(posts, "researcher_id", "posts", names).withColumn("last_event", none),
             _tag(messages, "sender_id", "sent", names).withColumn("last_event", none),
             _tag(messages, "recipient_id", "received", names).withColumn("last_event", none),
             _tag(runs, "researcher_id", "runs", names).withColumn("last_event", none),
             activity.select(F.col("researcher_id").alias("id"), *[F.lit(0).cast("bigint").alias(n) for n in names],
                             F.col("ts").alias("last_event"))]
    counts = (union_all(parts)
              .groupBy("id").agg(*[F.sum(n).alias(n) for n in names], F.max("last_event").alias("last_event")))
    out = researchers.select("id").join(counts, "id", "left")
    return out.select("id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names], "last_event")


def lookup_targets(activity: DataFrame, researchers: DataFrame) -> DataFrame:
    targets = (activity.filter(F.col("kind").isin("follow", "unfollow") & F.col("target_id").isNotNull())
               .select("target_id").distinct())
    names = researchers.select(F.col("id").alias("target_id"), "researcher_name", F.lit(True).alias("_found"))
    return targets.join(names, "target_id", "left").select(
        "target_id", F.coalesce("_found", F.lit(False)).alias("found"), "researcher_name")


def posts_with_authors(posts: DataFrame, researchers: DataFrame) -> DataFrame:
    authors = researchers.select(F.col("id").alias("researcher_id"), F.col("researcher_name").alias("author_name"),
                                 avatar_url(F.col("email")).alias("avatar"))
    return posts.select("id", "researcher_id").join(authors, "researcher_id", "left").select(
        "id", "researcher_id", "author_name", "avatar")


def foreign_language_posts(posts: DataFrame, locale: str = "en") -> DataFrame:
    return posts.filter(F.col("language").isNotNull() & (F.col("language") != "") & (F.col("language") != locale)) \
        .select("id", "language")


def following_lists(researchers: DataFrame, follows: DataFrame) -> DataFrame:
    """For every researcher, the researchers they follow, with names (follower_lists read the other way)."""
    names = researchers.select(F.col("id").alias("followed_id"), F.col("researcher_name").alias("followed_name"))
    return (known_edges(follows, researchers).join(names, "followed_id")
            .select(F.col("follower_id").alias("researcher_id"), "followed_id", "followed_name"))


def lookup_by_key(keys: DataFrame, table: DataFrame, key: str, table_key: str | None = None) -> DataFrame:
    """Resolve a table of keys against ``table``: every key once, with ``found`` and the matching row's columns.

    Keys are deduplicated first, so a repeated key costs one probe; the table side keeps
    one row per key when ``table_key`` is unique (ids, names and emails are).
    """
    table_key = table_key or key
    wanted = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    rows = table.withColumnRenamed(table_key, key).withColumn("_found", F.lit(True))
    out = wanted.join(rows, key, "left")
    return out.select(key, F.coalesce("_found", F.lit(False)).alias("found"),
                      *[c for c in rows.columns if c not in (key, "_found")])


def is_following(pairs: DataFrame, follows: DataFrame) -> DataFrame:
    """``pairs`` (follower_id, followed_id) with ``following``: whether that directed edge exists."""
    edges = edge_set(follows).withColumn("_edge", F.lit(True))
    return pairs.join(edges, ["follower_id", "followed_id"], "left").select(
        *pairs.columns, F.coalesce("_edge", F.lit(False)).alias("following"))


def add_follows(follows: DataFrame, additions: DataFrame, researchers: DataFrame) -> DataFrame:
    """Edges plus a batch of follows; self-follows and unknown researchers are refused, present edges stay once."""
    valid = known_edges(additions, researchers).filter(F.col("follower_id") != F.col("followed_id"))
    return edge_set(follows).unionByName(valid).dropDuplicates()


def remove_follows(follows: DataFrame, removals: DataFrame) -> DataFrame:
    """Edges minus a batch of unfollows (absent edges are ignored)."""
    return edge_set(follows).join(removals.select("follower_id", "followed_id"), ["follower_id", "followed_id"],
                                  "left_anti")


def listing_pages(researchers: DataFrame, posts: DataFrame, messages: DataFrame, runs: DataFrame, follows: DataFrame,
                  page: int | None = None, size: int = 10) -> DataFrame:
    """The five listings kept per researcher, in pages: dated items newest first, researchers by id."""
    def dated(name: str, items: DataFrame, owner: str) -> DataFrame:
        return items.select(F.lit(name).alias("listing"), F.col(owner).alias("researcher_id"), F.col("id").alias("item_id"),
                            F.col("timestamp").alias("_time"), (-F.col("id")).alias("_tie"))

    def people(name: str, owner: str, other: str) -> DataFrame:
        return edges.select(F.lit(name).alias("listing"), F.col(owner).alias("researcher_id"), F.col(other).alias("item_id"),
                            F.lit(None).cast("timestamp").alias("_time"), F.col(other).alias("_tie"))

    edges = known_edges(follows, researchers).dropDuplicates()
    items = dated("posts", posts, "researcher_id").unionByName(dated("inbox", messages, "recipient_id")) \
        .unionByName(dated("runs", runs, "researcher_id")).unionByName(people("followers", "followed_id", "follower_id")) \
        .unionByName(people("following", "follower_id", "followed_id"))
    items = items.join(researchers.select(F.col("id").alias("researcher_id")), "researcher_id", "left_semi")
    return all_pages(items, ["listing", "researcher_id"], [F.col("_time").desc(), F.col("_tie")], size, page) \
        .select("listing", "researcher_id", "page", "rank", "item_id", "total_items", "total_pages")


def later_events(points: DataFrame, events: DataFrame) -> DataFrame:
    """``points`` (point, key, t) plus ``later``: how many ``events`` (key, t) of the same key are strictly later.

    Events and points are sorted together. A point's place among all rows, less its place among the points,
    is the number of events before it, and a last point for every key gives the number up to the key's end.
    So no event meets a point, and a key with very many of either is spread over many tasks.
    """
    ends = points.select("key").distinct().select(F.lit(0).cast("bigint").alias("point"), "key", F.lit("9999-12-31").cast("timestamp").alias("t"), F.lit(True).alias("end"))
    rows = cut_lineage(points.select(F.col("point").cast("bigint"), "key", "t", F.lit(False).alias("end")).unionByName(ends).withColumn("is_point", F.lit(True)))
    every = rows.unionByName(events.filter("t IS NOT NULL").select("key", "t", F.lit(False).alias("is_point")), allowMissingColumns=True)
    order = ["key", "t", "is_point", "end", "point"]
    among_all = global_positions(every.select(*order), order, "_all").filter("is_point").select("key", "end", "point", "_all")
    among_points = global_positions(rows.select(*order), order, "_own").select("key", "end", "point", "_own")
    before = cut_lineage(among_all.join(among_points, ["key", "end", "point"]).select("key", "end", "point", (F.col("_all") - F.col("_own")).alias("before")))
    last = cut_lineage(before.filter("end").select("key", F.col("before").alias("upto")))
    return before.filter("NOT end").join(last, "key").select("point", "key", (F.col("upto") - F.col("before")).alias("later"))


def unseen_activity(researchers: DataFrame, follows: DataFrame, posts: DataFrame, runs: DataFrame, messages: DataFrame) -> DataFrame:
    """What every researcher missed since they were last seen: posts and runs of those they follow, and unread messages."""
    seen = researchers.select(F.col("id").alias("follower_id"), F.coalesce("last_seen", read_floor()).alias("t"))
    sources = cut_lineage(edge_set(follows).filter("follower_id != followed_id").join(seen, "follower_id"))
    kinds = {"post": posts, "run": runs}
    points = sources.select(F.col("follower_id").alias("point"), "t", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col("followed_id").alias("id")) for kind in kinds])).alias("key"))
    events = [rows.select(F.struct(F.lit(kind).alias("kind"), F.col("researcher_id").alias("id")).alias("key"), F.col("timestamp").alias("t"))
              for kind, rows in kinds.items()]
    later = later_events(points, events[0].unionByName(events[1])).filter("later > 0").groupBy(F.col("point").alias("id")).agg(
        F.sum(F.when(F.col("key.kind") == "post", F.col("later"))).alias("new_posts"),
        F.count(F.when(F.col("key.kind") == "post", True)).alias("authors"),
        F.sum(F.when(F.col("key.kind") == "run", F.col("later"))).alias("new_runs"))
    # Stored, so that the join can split the followers of a popular author.
    newest = cut_lineage(posts.groupBy(F.col("researcher_id").alias("followed_id")).agg(F.max(F.struct("timestamp", "id")).alias("newest")))
    newest = sources.join(newest, "followed_id").filter("newest.timestamp > t").groupBy(F.col("follower_id").alias("id")).agg(F.max("newest").alias("newest"))
    return unread_counts(researchers, messages).join(later, "id", "left").join(newest, "id", "left").select(
        "id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new_posts", "authors")], F.col("newest.id").alias("newest_post_id"),
        F.coalesce("new_runs", F.lit(0)).cast("bigint").alias("new_runs"), "unread")

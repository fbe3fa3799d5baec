"""The first page of every researcher's home feed, kept current as posts and follow requests stream in."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.functions.payloads import json_long
from helixnet.operators.maintenance import screen_follow_requests
from helixnet.operators.network import home_feed
from helixnet.session import cut_lineage
from helixnet.sources.buckets import BucketedTable
from helixnet.streaming.common import committed_batches, compact, latest_snapshot, read_batches, run_until_caught_up, stream_table, write_batch_once
from helixnet.streaming.follows import ACTIVITY_SCHEMA
from helixnet.streaming.search_index import CHANGE_SCHEMA

FEEDS = "viewer_id long, post_ids array<long>"
EDGE_STATE = "last struct<ts:timestamp,id:bigint,on:boolean>"
POST_STATE = "last struct<seq:bigint,on:boolean,ts:timestamp{}>"


class HomeFeeds:
    """Feeds, and the posts and follow edges behind them, in one folder.

    Edges are kept by follower and by followed researcher, posts by id and by author, each in buckets. A micro-batch reads
    the buckets that it concerns, and computes anew the feeds of those whose authors' posts or whose own edges changed.
    Older posts are all there to take the place of removed ones.
    """

    def __init__(self, spark: SparkSession, researchers: DataFrame, out_dir: str):
        self.spark, self.researchers, self.feeds = spark, researchers, f"{out_dir}/feeds"
        edge = "follower_id long, followed_id long, " + EDGE_STATE
        self.followed = BucketedTable(spark, f"{out_dir}/followed", ("follower_id", "followed_id"), edge)
        self.followers = BucketedTable(spark, f"{out_dir}/followers", ("followed_id", "follower_id"), edge)
        self.posts = BucketedTable(spark, f"{out_dir}/posts", ("post_id",), "post_id long, " + POST_STATE.format(",author:bigint"))
        self.authored = BucketedTable(spark, f"{out_dir}/authored", ("author", "post_id"), "author long, post_id long, " + POST_STATE.format(""))

    def start(self, follows: DataFrame, posts: DataFrame) -> None:
        """Store the state before any event. The feeds come last: without them, the start is made again."""
        if latest_snapshot(self.spark, self.feeds):
            return
        none = F.lit(None)
        edges = follows.select("follower_id", "followed_id", F.struct(
            none.cast("timestamp").alias("ts"), none.cast("long").alias("id"), F.lit(True).alias("on")).alias("last"))
        state = [none.cast("long").alias("seq"), F.lit(True).alias("on"), F.col("timestamp").alias("ts")]
        author = F.col("researcher_id").alias("author")
        self.followed.update(edges)
        self.followers.update(edges)
        self.posts.update(posts.select(F.col("id").alias("post_id"), F.struct(*state, author).alias("last")))
        self.authored.update(posts.select(author, F.col("id").alias("post_id"), F.struct(*state).alias("last")))
        feeds = self._pages(self.researchers, follows, posts).withColumn("batch_id", F.lit(-1).cast("long"))
        feeds.write.parquet(f"{self.feeds}/_snapshot/upto=-1/attempt={uuid.uuid4().hex}")

    @staticmethod
    def _pages(viewers: DataFrame, follows: DataFrame, posts: DataFrame) -> DataFrame:
        """(viewer_id, post_ids): one row per viewer, also for an empty feed."""
        pages = home_feed(viewers, follows, posts).groupBy("viewer_id").agg(F.sort_array(F.collect_list(F.struct("rank", "post_id"))).alias("page"))
        return viewers.select(F.col("id").alias("viewer_id")).join(pages, "viewer_id", "left") \
            .select("viewer_id", F.coalesce("page.post_id", F.array().cast("array<long>")).alias("post_ids"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``feed_events``. Every step can be repeated, so a batch that broke off is simply applied again."""
        batch = cut_lineage(batch)
        edges = self._apply_follow_requests(batch.filter(F.col("kind").isin("follow", "unfollow")))
        changed, moves = self._post_moves(batch.filter(F.col("kind").isin("add", "delete")))
        self.authored.update(moves)
        if batch_id not in committed_batches(self.spark, self.feeds):
            authors = cut_lineage(moves.select("author").distinct())
            readers = self.followers.rows_of(authors.select(F.col("author").alias("followed_id"))).filter("last.on").select("follower_id")
            viewers = readers.unionByName(edges.select("follower_id")).unionByName(authors.select(F.col("author").alias("follower_id"))).distinct()
            viewers = cut_lineage(viewers.join(self.researchers.select(F.col("id").alias("follower_id")), "follower_id", "left_semi"))
            follows = cut_lineage(self.followed.rows_of(viewers).filter("last.on").select("follower_id", "followed_id"))
            shown = follows.select(F.col("followed_id").alias("author")).unionByName(viewers.select(F.col("follower_id").alias("author"))).distinct()
            posts = self.authored.rows_of(cut_lineage(shown)).filter("last.on") \
                .select(F.col("post_id").alias("id"), F.col("author").alias("researcher_id"), F.col("last.ts").alias("timestamp"))
            write_batch_once(self.spark, self._pages(viewers.select(F.col("follower_id").alias("id")), follows, posts), self.feeds, batch_id)
        # Last, because what it held before tells whose posts were taken away.
        self.posts.update(changed)

    def _apply_follow_requests(self, requests: DataFrame) -> DataFrame:
        named = requests.select("id", "ts", "kind", F.col("who").alias("follower_id"), F.col("target").alias("followed_id"))
        valid = screen_follow_requests(named, self.researchers).filter(F.col("refusal").isNull())
        edges = cut_lineage(valid.select("follower_id", "followed_id", F.struct("ts", "id", (F.col("kind") == "follow").alias("on")).alias("last")))
        self.followed.update(edges)
        self.followers.update(edges)
        return edges

    def _post_moves(self, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The newest change of each post, and what it adds to or takes from its authors."""
        newest = changes.groupBy(F.col("target").alias("post_id")).agg(F.max(F.struct(
            F.col("id").alias("seq"), (F.col("kind") == "add").alias("on"), "ts", F.col("who").alias("author"))).alias("last"))
        newest = cut_lineage(newest)
        before = self.posts.rows_of(newest).withColumnRenamed("last", "old")
        both = newest.join(before, "post_id", "left").filter("old IS NULL OR old.seq IS NULL OR last.seq > old.seq")
        taken = both.filter("old.on").select(F.col("old.author").alias("author"), "post_id", F.struct(
            F.col("last.seq").alias("seq"), F.lit(False).alias("on"), F.col("last.ts").alias("ts")).alias("last"))
        # If the author stays, this row is the greater of the two.
        given = both.filter("last.on").select(F.col("last.author").alias("author"), "post_id", F.struct("last.seq", "last.on", "last.ts").alias("last"))
        return newest, cut_lineage(taken.unionByName(given))


def feed_events(activity: DataFrame, change_log: DataFrame) -> DataFrame:
    """Follow requests, and posts added or deleted, as (kind, who, target, ts, id).

    An added post is its author's; one without an author, and an update, change no feed.
    """
    requests = activity.filter(F.col("kind").isin("follow", "unfollow")).select(
        "kind", F.col("researcher_id").alias("who"), F.col("target_id").alias("target"), "ts", "id")
    posts = change_log.filter((F.col("entity") == "post") & F.col("post_id").isNotNull() & F.col("op").isin("add", "delete")) \
        .select(F.col("op").alias("kind"), json_long(F.col("fields_json"), "researcher_id").alias("who"), F.col("post_id").alias("target"), "ts", F.col("seq").alias("id"))
    return requests.unionByName(posts.filter("kind = 'delete' OR who IS NOT NULL"))


def run_home_feed_stream(spark: SparkSession, source_root: str, researchers: DataFrame, follows: DataFrame, posts: DataFrame, out_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Bring the feeds in ``out_dir`` up to date with the activity and change logs under ``source_root``.

    ``follows`` and ``posts`` are the state before both logs; they are read by the first run only. Each micro-batch emits
    the feeds that it concerns. Events may come late, repeatedly and in any order.
    """
    feeds = HomeFeeds(spark, researchers, out_dir)
    feeds.start(follows, posts)
    events = feed_events(stream_table(spark, source_root, "activity_events", ACTIVITY_SCHEMA, max_files_per_trigger),
                         stream_table(spark, source_root, "change_log", CHANGE_SCHEMA, max_files_per_trigger))
    run_until_caught_up(events, feeds.feeds, f"{out_dir}/_checkpoint", "append", feeds.apply)


def _feed_schema(spark: SparkSession):
    return spark.createDataFrame([], FEEDS).schema


def current_feeds(spark: SparkSession, out_dir: str) -> DataFrame:
    """(viewer_id, rank, post_id) of every feed as it is now."""
    newest = read_batches(spark, f"{out_dir}/feeds", _feed_schema(spark)).groupBy("viewer_id").agg(F.max_by("post_ids", "batch_id").alias("post_ids"))
    return newest.select("viewer_id", F.posexplode("post_ids").alias("rank", "post_id")).withColumn("rank", F.col("rank") + 1)


def compact_feeds(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the emitted feeds into the newest one per viewer."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("viewer_id").agg(F.max_by("post_ids", "batch_id").alias("post_ids"), F.max("batch_id").alias("batch_id"))
    return compact(spark, f"{out_dir}/feeds", _feed_schema(spark), fold)

"""The stored search index of posts: ranked search that skips blocks, and updates that touch changed posts only.

An index folder holds

- ``segments``: postings in blocks of neighbouring posts. A block of a term knows the highest
  term count and the shortest post in it, which bound the score it can add. Each update adds a
  segment; a posting counts unless a later segment holds its post.
- ``history``: the stored posts and all changes to them, in buckets by post id. An update reads and
  rewrites the buckets of the posts it changes, so late changes still take their place in order.
- ``versions``: which segments and buckets are current. A version is written last, so a search sees
  an update whole or not at all, and an update that broke off has no effect. One job at a time may
  update an index.

Segments are merged whenever one has grown to half the size of the one before it, so their number
grows with the logarithm of the number of posts. Replaced files stay in place, unread.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from helixnet.operators import search as ops
from helixnet.session import cut_lineage, glob_paths

BLOCK_POSTS = 4096
BUCKETS = 16
# Blocks scored first for every query. Their hits set the score that other blocks must be able to reach.
FIRST_BLOCKS = 2

POSTS = "array<struct<post_id:bigint,tf:bigint,doc_len:bigint>>"
SCHEMAS = {
    "blocks": f"term string, block long, top_tf long, least_len long, posts {POSTS}",
    "counts": "term string, n long",
    "replaced": "post_id long",
}
HISTORY = "post_id long, seq long, op string, has_body boolean, body string"
VERSION = "batch long, segments array<struct<folder:string,posts:bigint,docs:bigint,length:bigint>>, buckets array<string>"
STORED = "stored"


def current_version(spark: SparkSession, index_dir: str) -> Row | None:
    """The newest complete version of the index, or None if there is none."""
    found = [path.rsplit("/", 1)[0] for path in glob_paths(spark, f"{index_dir}/versions/*/_SUCCESS")]
    return spark.read.schema(VERSION).json(max(found)).first() if found else None


def _write_version(spark: SparkSession, index_dir: str, batch: int, segments: list, buckets: list[str]) -> None:
    number = 1 + max((int(p.rsplit("/", 2)[1].split("-")[0]) for p in glob_paths(spark, f"{index_dir}/versions/*/_SUCCESS")), default=0)
    row = spark.createDataFrame([(batch, [tuple(s) for s in segments], buckets)], VERSION)
    row.coalesce(1).write.json(f"{index_dir}/versions/{number:010d}-{uuid.uuid4().hex}")


def _read(spark: SparkSession, segments: list, part: str) -> DataFrame:
    """The rows of ``part`` in all ``segments``, with each segment's place among them as ``at``."""
    rows = [spark.read.schema(SCHEMAS[part]).parquet(f"{s.folder}/{part}").withColumn("at", F.lit(i)) for i, s in enumerate(segments)]
    return rows[0] if len(rows) == 1 else rows[0].unionByName(_union(rows[1:]))


def _union(frames: list[DataFrame]) -> DataFrame:
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return merged


def _without_replaced(spark: SparkSession, postings: DataFrame, segments: list) -> DataFrame:
    """``postings`` (with ``at`` and ``post_id``) whose post is in no later segment."""
    if len(segments) == 1:
        return postings
    newest = _read(spark, segments, "replaced").groupBy("post_id").agg(F.max("at").alias("_newest"))
    return postings.join(newest, "post_id", "left").filter(F.coalesce("_newest", F.lit(0)) <= F.col("at")).drop("_newest")


def _write_blocks(postings: DataFrame, folder: str) -> None:
    blocks = postings.groupBy("term", F.floor(F.col("post_id") / BLOCK_POSTS).alias("block")).agg(
        F.max("tf").alias("top_tf"), F.min("doc_len").alias("least_len"), F.sort_array(F.collect_list(F.struct("post_id", "tf", "doc_len"))).alias("posts"))
    blocks.repartitionByRange("term", "block").sortWithinPartitions("term", "block").write.parquet(f"{folder}/blocks")


def _write_segment(posts: DataFrame, before: DataFrame, replaced: DataFrame, index_dir: str) -> Row:
    """Index ``posts`` as a new segment; its counts of terms, posts and lengths are those of ``posts`` less those of ``before``."""
    folder = f"{index_dir}/segments/{uuid.uuid4().hex}"
    _write_blocks(ops.postings(posts), folder)
    written = posts.sparkSession.read.schema(SCHEMAS["blocks"]).parquet(f"{folder}/blocks").select("term", F.size("posts").cast("long").alias("n"))
    lost = ops.postings(before).select("term", F.lit(-1).cast("long").alias("n"))
    written.unionByName(lost).groupBy("term").agg(F.sum("n").alias("n")).filter("n != 0").write.parquet(f"{folder}/counts")
    replaced.select("post_id").distinct().write.parquet(f"{folder}/replaced")
    (docs, length), (less_docs, less_length) = (
        ops.document_lengths(of).agg(F.count(F.lit(1)), F.coalesce(F.sum("doc_len"), F.lit(0))).first() for of in (posts, before))
    return Row(folder=folder, posts=docs, docs=docs - less_docs, length=length - less_length)


def _merged(spark: SparkSession, segments: list, first: bool, index_dir: str) -> Row:
    """Neighbouring segments as one; if they are the ``first`` of the index, they replace no earlier posts."""
    folder = f"{index_dir}/segments/{uuid.uuid4().hex}"
    exploded = _read(spark, segments, "blocks").select("at", "term", F.inline("posts"))
    _write_blocks(_without_replaced(spark, exploded, segments), folder)
    _read(spark, segments, "counts").groupBy("term").agg(F.sum("n").alias("n")).filter("n != 0").write.parquet(f"{folder}/counts")
    replaced = _read(spark, segments, "replaced").select("post_id").distinct()
    (replaced.limit(0) if first else replaced).write.parquet(f"{folder}/replaced")
    return Row(folder=folder, **{name: sum(s[name] for s in segments) for name in ("posts", "docs", "length")})


def create_index(posts: DataFrame, index_dir: str, buckets: int = BUCKETS) -> None:
    """Index ``posts`` (id, body) in a new folder. Without ``buckets`` the index can't be updated later."""
    spark = posts.sparkSession
    posts = posts.select("id", "body")
    segment = _write_segment(posts, posts.limit(0), spark.createDataFrame([], SCHEMAS["replaced"]), index_dir)
    held: list[str] = []
    if buckets:
        rows = posts.select(F.col("id").alias("post_id"), F.lit(None).cast("long").alias("seq"), F.lit(STORED).alias("op"), F.lit(True).alias("has_body"), "body")
        held = list(_write_history(rows, buckets, range(buckets), index_dir).values())
    _write_version(spark, index_dir, -1, [segment], held)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("post_id"), F.lit(buckets)).cast("int")


def _write_history(rows: DataFrame, buckets: int, touched, index_dir: str) -> dict[int, str]:
    """Write the history of some buckets; return the folder that holds each."""
    folder = f"{index_dir}/history/{uuid.uuid4().hex}"
    rows.withColumn("bucket", _bucket(buckets)).repartitionByRange("bucket", "post_id").write.partitionBy("bucket").parquet(folder)
    written = {int(p.rsplit("=", 1)[1]) for p in glob_paths(rows.sparkSession, f"{folder}/bucket=*")}
    return {b: f"{folder}/bucket={b}" if b in written else "" for b in touched}


def _bodies(history: DataFrame) -> DataFrame:
    """(id, body) of the posts that a history leaves."""
    stored = history.filter(F.col("op") == STORED).select(F.col("post_id").alias("id"), "body")
    return ops.apply_post_changes(stored, history.filter(F.col("op") != STORED))


def update_index(spark: SparkSession, index_dir: str, changes: DataFrame, batch: int | None = None) -> int:
    """Apply post changes to a stored index; return how many posts were indexed anew.

    ``changes`` are those of ``post_changes``; known ones change nothing. A ``batch`` is applied once:
    if the index has seen it, or a later one, nothing happens.
    """
    version = current_version(spark, index_dir)
    if batch is not None and batch <= version.batch:
        return 0
    buckets = len(version.buckets)
    changes = cut_lineage(changes.dropDuplicates(["seq"]).select("post_id", "seq", "op", "has_body", "body"))
    touched = sorted(r[0] for r in changes.select(_bucket(buckets)).distinct().collect())
    files = [version.buckets[b] for b in touched if version.buckets[b]]
    known = spark.read.schema(HISTORY).parquet(*files) if files else spark.createDataFrame([], HISTORY)
    new = cut_lineage(changes.join(known.select("post_id", "seq"), ["post_id", "seq"], "left_anti"))
    posts = new.select("post_id").distinct()
    count = posts.count()
    segments, held = list(version.segments), list(version.buckets)
    if count:
        before = cut_lineage(known.join(posts, "post_id", "left_semi"))
        after = cut_lineage(_bodies(before.unionByName(new)))
        segments.append(_write_segment(after, _bodies(before), posts, index_dir))
        for bucket, folder in _write_history(known.unionByName(new), buckets, touched, index_dir).items():
            held[bucket] = folder
        while len(segments) > 1 and 2 * segments[-1].posts >= segments[-2].posts:
            segments[-2:] = [_merged(spark, segments[-2:], len(segments) == 2, index_dir)]
    if count or batch is not None:
        _write_version(spark, index_dir, version.batch if batch is None else batch, segments, held)
    return count


def merge_segments(spark: SparkSession, index_dir: str) -> None:
    """Merge all segments of an index into one."""
    version = current_version(spark, index_dir)
    if len(version.segments) > 1:
        _write_version(spark, index_dir, version.batch, [_merged(spark, version.segments, True, index_dir)], version.buckets)


def stored_postings(spark: SparkSession, index_dir: str) -> DataFrame:
    """(post_id, term, tf, doc_len) of every post and term in the index."""
    segments = current_version(spark, index_dir).segments
    rows = _read(spark, segments, "blocks").select("at", "term", F.inline("posts"))
    return _without_replaced(spark, rows, segments).select("post_id", "term", "tf", "doc_len")


class StoredSearch:
    """Ranked searches over one version of a stored index.

    The weight of each query term, and the statistics of the collection, are read once: their number
    is that of the queries' terms. Scores and hits are those of a search over the posts themselves.
    """

    def __init__(self, spark: SparkSession, index_dir: str, queries: list[str]):
        self.spark, self.segments = spark, current_version(spark, index_dir).segments
        pairs = [(r.query, r.term) for r in ops.query_terms(spark, queries).distinct().collect()]
        wanted = F.col("term").isin(*{term for _, term in pairs})
        found = {r.term: r.n for r in _read(spark, self.segments, "counts").filter(wanted).groupBy("term").agg(F.sum("n").alias("n")).collect()} if pairs else {}
        docs, length = (sum(s[name] for s in self.segments) for name in ("docs", "length"))
        self.mean_length = length / docs if docs and length else 1.0
        weights = [(query, term, math.log(1 + (docs - found[term] + 0.5) / (found[term] + 0.5))) for query, term in pairs if found.get(term)]
        self.weights = F.broadcast(spark.createDataFrame(weights, "query string, term string, idf double"))
        self.lists = _read(spark, self.segments, "blocks").filter(wanted if pairs else F.lit(False))

    def bounds(self) -> DataFrame:
        """(query, block, bound): the highest score that a post in the block could have."""
        best = self.lists.groupBy("term", "block").agg(F.max("top_tf").alias("tf"), F.min("least_len").alias("doc_len"))
        part = F.col("idf") * ops.term_share(F.col("tf"), F.col("doc_len"), self.mean_length)
        return best.join(self.weights, "term").groupBy("query", "block").agg(F.sum(part).alias("bound"))

    def scores(self, blocks: DataFrame) -> DataFrame:
        """(query, post_id, score) of all hits in the given (query, block) pairs."""
        rows = self.lists.join(self.weights, "term").join(blocks.select("query", "block"), ["query", "block"]) \
            .select("query", "term", "idf", "at", F.inline("posts"))
        part = F.col("idf") * ops.term_share(F.col("tf"), F.col("doc_len"), self.mean_length)
        return _without_replaced(self.spark, rows, self.segments).groupBy("query", "post_id").agg(F.round(F.sum(part), 6).alias("score"))

    def top(self, size: int) -> tuple[DataFrame, DataFrame]:
        """The ``size`` best hits of every query with their ranks, and the (query, block) pairs that were scored for them."""
        best = Window.partitionBy("query").orderBy(F.col("score").desc(), "post_id")
        order = Window.partitionBy("query").orderBy(F.col("bound").desc(), "block")
        bounds = cut_lineage(self.bounds())
        first = bounds.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= FIRST_BLOCKS).select("query", "block")
        hits = cut_lineage(self.scores(first).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= size))
        reached = hits.filter(F.col("rank") == size).select("query", F.col("score").alias("reached"))
        # Scores are rounded, and equal ones are ranked by post, so a block that can just reach the last hit counts.
        rest = bounds.join(first, ["query", "block"], "left_anti").join(reached, "query", "left") \
            .filter(F.col("bound") >= F.coalesce("reached", F.lit(0.0)) - 1e-6).select("query", "block")
        rest = cut_lineage(rest)
        every = hits.drop("rank").unionByName(self.scores(rest))
        return every.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= size), first.unionByName(rest)

    def totals(self) -> DataFrame:
        """(query, total): the number of posts that hold a term of the query; reads the posts' ids alone."""
        rows = self.lists.select("term", "at", F.explode("posts.post_id").alias("post_id")).join(self.weights, "term")
        return _without_replaced(self.spark, rows, self.segments).select("query", "post_id").distinct() \
            .groupBy("query").agg(F.count(F.lit(1)).alias("total"))


def search_index(spark: SparkSession, index_dir: str, queries: list[str], page: int = 1, size: int = 10) -> DataFrame:
    """One page of (query, rank, post_id, score, total) for every query; a query without hits has no rows."""
    search = StoredSearch(spark, index_dir, queries)
    hits, _ = search.top(page * size)
    return hits.filter(F.col("rank") > (page - 1) * size).join(search.totals(), "query") \
        .select("query", F.col("rank").cast("int"), "post_id", "score", "total")

"""Full-text search over posts: postings, BM25 ranking and incremental index upkeep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixnet.functions.payloads import json_member
from helixnet.functions.text import terms
from helixnet.operators.paging import page_of_table
from helixnet.session import cut_lineage

# BM25 parameters.
K1 = 1.2
B = 0.75


def postings(docs: DataFrame, id_col: str = "id", text_col: str = "body", only_terms: DataFrame | None = None) -> DataFrame:
    """(post_id, term, tf, doc_len) for every document and distinct term in it.

    doc_len is taken before the explode, and counting is partially aggregated per task;
    with ``only_terms`` (a small ``term`` table) only matching postings are shuffled.
    """
    tokens = docs.select(F.col(id_col).alias("post_id"), terms(F.col(text_col)).alias("_t"))
    exploded = tokens.select("post_id", F.size("_t").cast("bigint").alias("doc_len"), F.explode("_t").alias("term"))
    if only_terms is not None:
        exploded = exploded.join(F.broadcast(only_terms.select("term").distinct()), "term", "left_semi")
    return exploded.groupBy("post_id", "term", "doc_len").agg(F.count(F.lit(1)).alias("tf")) \
        .select("post_id", "term", "tf", "doc_len")


def document_lengths(docs: DataFrame, id_col: str = "id", text_col: str = "body") -> DataFrame:
    """(post_id, doc_len) of every document, 0 for those without terms."""
    return docs.select(F.col(id_col).alias("post_id"), F.coalesce(F.size(terms(F.col(text_col))), F.lit(0)).cast("bigint").alias("doc_len"))


def length_stats(lengths: DataFrame) -> DataFrame:
    """One row: the number of documents and their mean length in terms."""
    return lengths.agg(F.count(F.lit(1)).alias("n_docs"), F.coalesce(F.avg("doc_len"), F.lit(0.0)).alias("avg_len"))


def collection_stats(docs: DataFrame, text_col: str = "body") -> DataFrame:
    return length_stats(document_lengths(docs, text_col=text_col))


def query_terms(spark: SparkSession, queries: list[str]) -> DataFrame:
    """(query, term): each query's distinct terms under the index's own analysis."""
    q = spark.createDataFrame([(s,) for s in queries], "query string")
    return q.select("query", F.explode(F.array_distinct(terms(F.col("query")))).alias("term"))


def term_share(tf: Column, doc_len: Column, mean_length: float) -> Column:
    """What a term adds to a post's BM25 score, in units of its weight: more if frequent, less in a long post."""
    return tf * (K1 + 1) / (tf + K1 * ((1 - B) + B * doc_len / F.lit(mean_length)))


def bm25_scores(matched: DataFrame, stats: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group`` + post_id, the BM25 score (rounded to 6 places) from matched postings.

    ``matched`` holds (group..., post_id, term, tf, doc_len) for query terms only; document
    frequencies are counted over it per (group, term). ``stats`` is the one-row collection
    statistics; its two numbers are read once and enter the plan as constants.
    """
    row = stats.first()
    n_docs, avg_len = (row.n_docs, row.avg_len) if row is not None else (0, 0.0)
    df_t = matched.groupBy(*group, "term").agg(F.count(F.lit(1)).alias("df"))
    scored = matched.join(df_t, [*group, "term"])
    idf = F.log(1 + (F.lit(n_docs) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    part = idf * term_share(F.col("tf"), F.col("doc_len"), avg_len or 1.0)
    return scored.groupBy(*group, "post_id").agg(F.round(F.sum(part), 6).alias("score"))


def _rank_page(scores: DataFrame, page: int, size: int) -> DataFrame:
    """Number the top of the hits; the hits are scored once and stored, then counted and ranked."""
    scores = cut_lineage(scores)
    total = scores.count()
    rows = page_of_table(scores, [F.col("score").desc(), F.col("post_id").asc()], page, size)
    return rows.select(F.col("rank").cast("int"), "post_id", "score", F.lit(total).cast("bigint").alias("total"))


def _empty_page(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "rank int, post_id bigint, score double, total bigint")


def search(spark: SparkSession, posts: DataFrame, query: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of (rank, post_id, score, total) for ``query`` over the posts themselves; no hits, no rows.

    Only postings of the query's terms are built and shuffled.
    """
    wanted = [r.term for r in query_terms(spark, [query]).select("term").collect()]
    if not wanted:
        return _empty_page(spark)
    tokens = posts.select(F.col("id").alias("post_id"), terms(F.col("body")).alias("_t"))
    exploded = tokens.select("post_id", F.size("_t").cast("bigint").alias("doc_len"), F.explode("_t").alias("term")) \
        .filter(F.col("term").isin(*wanted))
    matched = exploded.groupBy("post_id", "term", "doc_len").agg(F.count(F.lit(1)).alias("tf"))
    return _rank_page(bm25_scores(matched, collection_stats(posts), []), page, size)


def search_many(spark: SparkSession, posts: DataFrame, queries: list[str], size: int = 10) -> DataFrame:
    """First page and hit total for every query, in one job; each query scored on its own."""
    qt = query_terms(spark, queries)
    tokens = posts.select(F.col("id").alias("post_id"), terms(F.col("body")).alias("_t"))
    exploded = tokens.select("post_id", F.size("_t").cast("bigint").alias("doc_len"), F.explode("_t").alias("term"))
    # The query list is an argument of bounded size: broadcasting its terms is safe.
    hits = exploded.join(F.broadcast(qt.select("term").distinct()), "term", "left_semi")
    counted = hits.groupBy("post_id", "term", "doc_len").agg(F.count(F.lit(1)).alias("tf"))
    matched = counted.join(F.broadcast(qt), "term")
    scores = bm25_scores(matched, collection_stats(posts), ["query"])
    totals = scores.groupBy("query").agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("post_id").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= size)
    return ranked.join(totals, "query").select("query", F.col("rank").cast("int"), "post_id", "score", "total")


def post_changes(change_log: DataFrame) -> DataFrame:
    """Post changes that name a post, each seq once: (seq, post_id, op, has_body, body)."""
    has_body, body = json_member(F.col("fields_json"), "body")
    return (change_log.filter((F.col("entity") == "post") & F.col("post_id").isNotNull()).dropDuplicates(["seq"])
            .select("seq", "post_id", "op", has_body.alias("has_body"), body.alias("body")))


def apply_post_changes(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """(id, body) of the posts after applying changes in ascending seq.

    'add' sets the body; 'update' replaces it only while the post exists and the change
    carries a body; 'delete' removes the post. Only changed posts are windowed (by post id,
    in seq order); a post's existence before each change is the last add/delete before it,
    else whether it was stored.
    """
    stored = posts.select(F.col("id").alias("post_id"), F.col("body").alias("_stored_body"), F.lit(True).alias("_stored"))
    ch = changes.join(stored, "post_id", "left")
    w = Window.partitionBy("post_id").orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    life = F.when(F.col("op") == "add", F.lit(True)).when(F.col("op") == "delete", F.lit(False))
    exists_before = F.coalesce(F.last(life, ignorenulls=True).over(before), F.coalesce("_stored", F.lit(False)))
    ch = ch.withColumn("_exists_before", exists_before)
    sets_body = (F.col("op") == "add") | ((F.col("op") == "update") & F.col("_exists_before") & F.col("has_body"))
    final = ch.groupBy("post_id").agg(
        F.max_by(life, F.when(life.isNotNull(), F.col("seq"))).alias("_last_life"),
        F.max_by(F.struct(F.col("body").alias("b")), F.when(sets_body, F.col("seq"))).alias("_last_body"),
        F.max(F.when(sets_body, F.col("seq"))).alias("_body_seq"),
        F.first("_stored", ignorenulls=True).alias("_stored"),
        F.first("_stored_body", ignorenulls=True).alias("_stored_body"))
    changed = final.select(
        "post_id",
        F.coalesce("_last_life", F.coalesce("_stored", F.lit(False))).alias("_exists"),
        F.when(F.col("_body_seq").isNotNull(), F.col("_last_body.b")).otherwise(F.col("_stored_body")).alias("body"))
    untouched = posts.select(F.col("id").alias("post_id"), "body").join(final.select("post_id"), "post_id", "left_anti")
    return untouched.unionByName(changed.filter("_exists").select("post_id", "body")).withColumnRenamed("post_id", "id")


def document_frequencies(posts: DataFrame) -> DataFrame:
    """(term, df): the number of posts containing each term, from one partially aggregated shuffle."""
    per_post = posts.select("id", F.array_distinct(terms(F.col("body"))).alias("_t"))
    return per_post.select(F.explode("_t").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def frequent_terms(posts: DataFrame, share: float = 0.01) -> DataFrame:
    """Terms found in at least ``share`` of all posts, with their post counts (exact counts)."""
    n_docs = posts.count()
    return (document_frequencies(posts).filter(F.col("df") >= F.lit(share * n_docs))
            .select("term", F.col("df").cast("double").alias("df_estimate")))

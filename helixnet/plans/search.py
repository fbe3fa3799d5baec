"""Search jobs: build and update the post index, ranked search, frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.operators import search as ops
from helixnet.plans import post_index
from helixnet.session import new_output_dir
from helixnet.sources.tables import read_table

DEFAULT_QUERY = "variant assay"
DEFAULT_QUERIES = ["variant assay", "sequencing reads", "anotación genes", "proben daten", "bug fixed"]

# ---------------------------------------------------------------- equivalent SQL

_TOKENS = r"regexp_extract_all(lower({0}), '[\p{{L}}\p{{N}}]+')"
_INDEX_CTE = f"""
t AS (SELECT id AS post_id, {_TOKENS.format('body')} AS ts FROM posts),
e AS (SELECT post_id, len(ts) AS doc_len, unnest(ts) AS term FROM t),
idx AS (SELECT post_id, term, count(*) AS tf, doc_len FROM e GROUP BY post_id, term, doc_len),
stats AS (SELECT count(*) AS n, avg(coalesce(len(ts), 0)) AS avg_len FROM t)"""
POST_INDEX_SQL = f"WITH {_INDEX_CTE} SELECT post_id, term, tf, doc_len FROM idx"
_CHANGED_POSTS_CTE = r"""
ch AS (SELECT DISTINCT seq, post_id, op, coalesce(json_exists(fields_json, '$.body'), false) AS has_body,
                   json_extract_string(fields_json, '$.body') AS body
            FROM change_log WHERE entity = 'post' AND post_id IS NOT NULL),
st AS (SELECT ch.*, p.id IS NOT NULL AS stored, p.body AS stored_body FROM ch LEFT JOIN posts p ON p.id = ch.post_id),
w AS (SELECT *, coalesce(last_value(CASE WHEN op = 'add' THEN true WHEN op = 'delete' THEN false END IGNORE NULLS)
                         OVER (PARTITION BY post_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                         stored) AS exists_before
      FROM st),
f AS (SELECT post_id,
             max(seq) FILTER (WHERE op IN ('add', 'delete')) AS life_seq,
             max(seq) FILTER (WHERE op = 'add' OR (op = 'update' AND exists_before AND has_body)) AS body_seq,
             bool_or(stored) AS stored, any_value(stored_body) AS stored_body
      FROM w GROUP BY post_id),
g AS (SELECT f.post_id, coalesce(l.op = 'add', f.stored) AS alive,
             CASE WHEN f.body_seq IS NULL THEN f.stored_body ELSE b.body END AS body
      FROM f LEFT JOIN w l ON l.post_id = f.post_id AND l.seq = f.life_seq
             LEFT JOIN w b ON b.post_id = f.post_id AND b.seq = f.body_seq),
final AS (SELECT id AS post_id, body FROM posts WHERE id NOT IN (SELECT post_id FROM f)
          UNION ALL SELECT post_id, body FROM g WHERE alive)"""
UPDATED_POST_INDEX_SQL = rf"""
WITH {_CHANGED_POSTS_CTE},
t AS (SELECT post_id, regexp_extract_all(lower(body), '[\p{{L}}\p{{N}}]+') AS ts FROM final),
e AS (SELECT post_id, len(ts) AS doc_len, unnest(ts) AS term FROM t)
SELECT post_id, term, count(*) AS tf, doc_len FROM e GROUP BY post_id, term, doc_len"""


def _ranked_sql(query: str, index: str = _INDEX_CTE) -> str:
    q = query.replace("'", "''")
    return f"""
WITH {index},
q AS (SELECT DISTINCT unnest({_TOKENS.format("'" + q + "'")}) AS term),
m AS (SELECT idx.* FROM idx JOIN q USING (term)),
dfs AS (SELECT term, count(*) AS df FROM m GROUP BY term),
s AS (SELECT post_id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
                                / (tf + 1.2 * (0.25 + 0.75 * doc_len / avg_len))), 6) AS score
      FROM m JOIN dfs USING (term), stats GROUP BY post_id)
SELECT row_number() OVER (ORDER BY score DESC, post_id) AS rank, post_id, score, count(*) OVER () AS total FROM s"""


SEARCH_POSTS_SQL = f"SELECT CAST(rank AS INTEGER) AS rank, post_id, score, total FROM ({_ranked_sql(DEFAULT_QUERY)}) WHERE rank <= 10"
SEARCH_POST_ROWS_SQL = f"""
SELECT CAST(h.rank AS INTEGER) AS rank, p.id, p.body, p.researcher_id, p.timestamp
FROM ({_ranked_sql(DEFAULT_QUERY)}) h JOIN posts p ON p.id = h.post_id WHERE h.rank <= 10"""
SEARCH_POSTS_BATCH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{q}' AS query, CAST(rank AS INTEGER) AS rank, post_id, score, total FROM ({_ranked_sql(q)}) WHERE rank <= 10"
    for q in DEFAULT_QUERIES)
_UPDATED_INDEX_CTE = _CHANGED_POSTS_CTE + "," + _INDEX_CTE.replace("id AS post_id", "post_id").replace("FROM posts", "FROM final")
SEARCH_STORED_INDEX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{q}' AS query, CAST(rank AS INTEGER) AS rank, post_id, score, total FROM ({_ranked_sql(q, _UPDATED_INDEX_CTE)}) WHERE rank <= 10"
    for q in DEFAULT_QUERIES)
FREQUENT_TERMS_EXACT_SQL = f"""
WITH t AS (SELECT id, list_distinct({_TOKENS.format('body')}) AS ts FROM posts),
d AS (SELECT unnest(ts) AS term FROM t)
SELECT term, CAST(count(*) AS DOUBLE) AS df_estimate FROM d GROUP BY term
HAVING count(*) >= 0.01 * (SELECT count(*) FROM posts)"""


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


# ---------------------------------------------------------------- jobs and queries


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index every post body into a fresh folder; return the stored postings."""
    out = new_output_dir(spark, "post_index")
    post_index.create_index(_posts(spark, tables_dir), out, buckets=0)
    return post_index.stored_postings(spark, out)


def _updated_index(spark: SparkSession, tables_dir: str) -> str:
    """The folder of a new index of the stored posts, brought up to date with the committed post changes."""
    out = new_output_dir(spark, "post_index")
    post_index.create_index(_posts(spark, tables_dir), out)
    post_index.update_index(spark, out, ops.post_changes(read_table(spark, tables_dir, "change_log")))
    return out


def update_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the stored posts, bring that index up to date with the committed post changes, and return its postings."""
    return post_index.stored_postings(spark, _updated_index(spark, tables_dir))


def search_stored_index(spark: SparkSession, tables_dir: str, queries: list[str] | None = None, size: int = 10) -> DataFrame:
    """First page and hit total for every query, from a stored index that committed post changes were applied to."""
    return post_index.search_index(spark, _updated_index(spark, tables_dir), queries or DEFAULT_QUERIES, size=size)


def current_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of the stored posts, without writing it."""
    return ops.postings(_posts(spark, tables_dir))


def search_posts(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, page: int = 1,
                 size: int = 10) -> DataFrame:
    return ops.search(spark, _posts(spark, tables_dir), query, page, size)


def search_post_rows(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, page: int = 1,
                     size: int = 10) -> DataFrame:
    """Full post rows of one page of hits; the page holds at most ``size`` ids, so it is broadcast."""
    posts = _posts(spark, tables_dir)
    hits = ops.search(spark, posts, query, page, size).select("rank", F.col("post_id").alias("id"))
    return posts.join(F.broadcast(hits), "id").select("rank", "id", "body", "researcher_id", "timestamp")


def search_posts_batch(spark: SparkSession, tables_dir: str, queries: list[str] | None = None,
                       size: int = 10) -> DataFrame:
    return ops.search_many(spark, _posts(spark, tables_dir), queries or DEFAULT_QUERIES, size)


def approx_frequent_terms(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return ops.frequent_terms(_posts(spark, tables_dir), share)

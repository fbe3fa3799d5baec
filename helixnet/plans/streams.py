"""The stream jobs as queries: each processes what is available now into a fresh folder and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixnet.plans import post_index
from helixnet.session import new_output_dir
from helixnet.sources import run_store
from helixnet.sources.tables import read_table
from helixnet.streaming import follows, home_feeds, notifications, run_imports, search_index, unread


def stream_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "notification_stream")
    notifications.run_notification_stream(spark, tables_dir, out)
    return notifications.current_notifications(spark, out)


def stream_task_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "task_progress_stream")
    notifications.run_task_progress_stream(spark, tables_dir, out)
    return notifications.current_task_progress(spark, out, read_table(spark, tables_dir, "tasks"))


def stream_unread_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    researchers = read_table(spark, tables_dir, "researchers")
    out = new_output_dir(spark, "unread_stream")
    unread.run_unread_stream(spark, tables_dir, researchers, out)
    return unread.current_unread(spark, out, researchers)


def stream_follow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    researchers = read_table(spark, tables_dir, "researchers")
    out = new_output_dir(spark, "follow_stream")
    follows.run_follow_stream(spark, tables_dir, researchers, out)
    return follows.current_edges(spark, out, read_table(spark, tables_dir, "follows"))


def stream_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "search_index_stream")
    search_index.run_search_index_stream(spark, tables_dir, read_table(spark, tables_dir, "posts"), out)
    return post_index.stored_postings(spark, out)


def stream_run_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = read_table(spark, tables_dir, "runs")
    out = new_output_dir(spark, "run_import_stream")
    store = f"{out}/store"
    run_store.seed_runs(store, runs)
    run_imports.run_import_stream(spark, tables_dir, store, f"{out}/_checkpoint")
    return run_imports.imported_rows(spark, store)


STREAMED_HOME_FEEDS_SQL = """
WITH req AS (SELECT DISTINCT id, researcher_id AS f, target_id AS t, kind, ts FROM activity_events WHERE kind IN ('follow', 'unfollow')),
ok AS (SELECT * FROM req WHERE t IS NOT NULL AND (kind = 'unfollow' OR (f <> t AND f IN (SELECT id FROM researchers)
                                                                      AND t IN (SELECT id FROM researchers)))),
last AS (SELECT f, t, arg_max(kind, (ts, id)) AS k FROM ok GROUP BY f, t),
edges AS (SELECT follower_id AS f, followed_id AS t FROM follows ANTI JOIN last ON last.f = follower_id AND last.t = followed_id
          UNION SELECT f, t FROM last WHERE k = 'follow'),
changes AS (SELECT DISTINCT seq, op, post_id, ts, TRY_CAST(json_extract(fields_json, '$.researcher_id') AS BIGINT) AS author
            FROM change_log WHERE entity = 'post' AND post_id IS NOT NULL AND op IN ('add', 'delete')),
newest AS (SELECT post_id, arg_max({'op': op, 'ts': ts, 'author': author}, seq) AS c FROM changes WHERE op = 'delete' OR author IS NOT NULL GROUP BY post_id),
live AS (SELECT id, researcher_id AS author, timestamp AS ts FROM posts WHERE id NOT IN (SELECT post_id FROM newest)
         UNION ALL SELECT post_id, c.author, c.ts FROM newest WHERE c.op = 'add'),
pairs AS (SELECT f AS viewer_id, t AS author FROM edges WHERE f IN (SELECT id FROM researchers) UNION SELECT id, id FROM researchers)
SELECT viewer_id, CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY ts DESC, id DESC) AS INTEGER) AS rank, id AS post_id
FROM pairs JOIN live USING (author) QUALIFY rank <= 10"""


def stream_home_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "home_feed_stream")
    researchers, edges, posts = (read_table(spark, tables_dir, name) for name in ("researchers", "follows", "posts"))
    home_feeds.run_home_feed_stream(spark, tables_dir, researchers, edges, posts, out)
    return home_feeds.current_feeds(spark, out)

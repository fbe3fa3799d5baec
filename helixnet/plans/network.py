"""Named queries over the research network: feeds, inboxes, counts, profiles and the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.functions.times import utc_day
from helixnet.operators import graph, messaging, network
from helixnet.operators import notifications as notification_ops
from helixnet.operators.paging import store_listing
from helixnet.session import new_output_dir
from helixnet.sources.tables import read_table

# ---------------------------------------------------------------- equivalent SQL

_AVATAR = "'https://www.gravatar.com/avatar/' || md5(lower(email)) || '?d=identicon&s=128'"
_ISO_LAST_SEEN = ("CASE WHEN last_seen IS NULL THEN NULL ELSE strftime(last_seen, '%Y-%m-%dT%H:%M:%S') || "
                  "CASE WHEN epoch_us(last_seen) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(last_seen) % 1000000 "
                  "AS VARCHAR), 6, '0') ELSE '' END || '+00:00' END")

HOME_FEED_FIRST_PAGE_SQL = """
WITH pairs AS (
  SELECT DISTINCT f.follower_id AS viewer_id, f.followed_id AS author_id
  FROM (SELECT DISTINCT follower_id, followed_id FROM follows) f JOIN researchers r ON r.id = f.follower_id
  UNION SELECT id, id FROM researchers),
feed AS (
  SELECT p.viewer_id, row_number() OVER (PARTITION BY p.viewer_id ORDER BY t.timestamp DESC, t.id DESC) AS rank,
         t.id AS post_id
  FROM pairs p JOIN posts t ON t.researcher_id = p.author_id)
SELECT viewer_id, CAST(rank AS INTEGER) AS rank, post_id FROM feed WHERE rank <= 10"""
AUTHOR_POSTS_FIRST_PAGE_SQL = """
SELECT researcher_id, CAST(rank AS INTEGER) AS rank, id AS post_id FROM (
  SELECT *, row_number() OVER (PARTITION BY researcher_id ORDER BY timestamp DESC, id DESC) AS rank FROM posts)
WHERE rank <= 10"""
INBOX_FIRST_PAGE_SQL = """
SELECT recipient_id, CAST(rank AS INTEGER) AS rank, id AS message_id, sender_id FROM (
  SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY timestamp DESC, id DESC) AS rank FROM messages)
WHERE rank <= 10"""
UNREAD_COUNTS_SQL = """
SELECT r.id, count(m.id) AS unread FROM researchers r LEFT JOIN messages m
  ON m.recipient_id = r.id
 AND m.timestamp > coalesce(r.last_message_read_time, TIMESTAMPTZ '1900-01-01 00:00:00+00')
GROUP BY r.id"""
MESSAGES_WITH_PARTIES_SQL = """
SELECT m.id, m.sender_id, s.researcher_name AS sender_name, m.recipient_id, r.researcher_name AS recipient_name
FROM messages m LEFT JOIN researchers s ON s.id = m.sender_id LEFT JOIN researchers r ON r.id = m.recipient_id"""
POSTS_WITH_AUTHORS_SQL = f"""
SELECT p.id, p.researcher_id, r.researcher_name AS author_name,
       CASE WHEN r.id IS NULL THEN NULL ELSE {_AVATAR} END AS avatar
FROM posts p LEFT JOIN researchers r ON r.id = p.researcher_id"""
FOREIGN_LANGUAGE_POSTS_SQL = """
SELECT id, language FROM posts WHERE language IS NOT NULL AND language <> '' AND language <> 'en'"""
FOLLOW_DEGREES_SQL = """
SELECT r.id, (SELECT count(*) FROM (SELECT DISTINCT follower_id, followed_id FROM follows) f WHERE f.followed_id = r.id) AS followers,
             (SELECT count(*) FROM (SELECT DISTINCT follower_id, followed_id FROM follows) f WHERE f.follower_id = r.id) AS following
FROM researchers r"""
POST_COUNTS_SQL = """
SELECT r.id, (SELECT count(*) FROM posts p WHERE p.researcher_id = r.id) AS posts FROM researchers r"""
RESEARCHER_PROFILES_SQL = f"""
SELECT r.id, r.researcher_name, {_ISO_LAST_SEEN} AS last_seen, r.about_me,
       (SELECT count(*) FROM posts p WHERE p.researcher_id = r.id) AS post_count,
       (SELECT count(*) FROM (SELECT DISTINCT follower_id, followed_id FROM follows) f WHERE f.followed_id = r.id) AS follower_count,
       (SELECT count(*) FROM (SELECT DISTINCT follower_id, followed_id FROM follows) f WHERE f.follower_id = r.id) AS following_count,
       {_AVATAR} AS avatar
FROM researchers r"""
AVATAR_URLS_SQL = f"SELECT id, {_AVATAR} AS avatar FROM researchers"
FOLLOWER_LISTS_SQL = """
SELECT f.followed_id AS researcher_id, f.follower_id, a.researcher_name AS follower_name
FROM (SELECT DISTINCT follower_id, followed_id FROM follows) f JOIN researchers a ON a.id = f.follower_id JOIN researchers b ON b.id = f.followed_id"""
FOLLOWING_LISTS_SQL = """
SELECT f.follower_id AS researcher_id, f.followed_id, b.researcher_name AS followed_name
FROM (SELECT DISTINCT follower_id, followed_id FROM follows) f JOIN researchers a ON a.id = f.follower_id JOIN researchers b ON b.id = f.followed_id"""
MESSAGE_PAIR_FOLLOW_FLAGS_SQL = """
SELECT m.sender_id, m.recipient_id,
       EXISTS (SELECT 1 FROM (SELECT DISTINCT follower_id, followed_id FROM follows) f WHERE f.follower_id = m.sender_id AND f.followed_id = m.recipient_id) AS follows,
       count(*) AS messages
FROM messages m GROUP BY m.sender_id, m.recipient_id"""
FOLLOW_CANDIDATE_COUNTS_SQL = """
SELECT v.id, (SELECT count(*) FROM researchers c WHERE c.id <> v.id AND NOT EXISTS (
                SELECT 1 FROM (SELECT DISTINCT follower_id, followed_id FROM follows) f WHERE f.follower_id = v.id AND f.followed_id = c.id)) AS candidates
FROM researchers v"""
MUTUAL_FOLLOWS_SQL = """
SELECT f.follower_id AS a, f.followed_id AS b FROM (SELECT DISTINCT follower_id, followed_id FROM follows) f JOIN (SELECT DISTINCT follower_id, followed_id FROM follows) g
  ON g.follower_id = f.followed_id AND g.followed_id = f.follower_id
WHERE f.follower_id < f.followed_id"""
FRIENDS_OF_FRIENDS_SQL = """
SELECT e1.follower_id AS viewer_id, e2.followed_id AS candidate_id, count(DISTINCT e1.followed_id) AS via
FROM (SELECT DISTINCT follower_id, followed_id FROM follows) e1 JOIN (SELECT DISTINCT follower_id, followed_id FROM follows) e2 ON e2.follower_id = e1.followed_id
WHERE e1.followed_id <> e1.follower_id AND e1.followed_id <> e2.followed_id AND e2.followed_id <> e1.follower_id
  AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT follower_id, followed_id FROM follows) d WHERE d.follower_id = e1.follower_id AND d.followed_id = e2.followed_id)
GROUP BY 1, 2"""
FOLLOW_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT f.follower_id AS a, f.followed_id AS b FROM follows f
  WHERE f.follower_id <> f.followed_id AND f.follower_id IN (SELECT id FROM researchers)
    AND f.followed_id IN (SELECT id FROM researchers)),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(id, c) AS (SELECT id, id FROM researchers UNION SELECT r.id, u.b FROM reach r JOIN u ON u.a = r.c)
SELECT id, min(c) AS component_id FROM reach GROUP BY id"""
RESEARCHER_DIRECTORY_PAGE_SQL = """
WITH ranked AS (SELECT row_number() OVER (ORDER BY researcher_name, id) AS rank, id, researcher_name
                FROM researchers),
     total AS (SELECT count(*) AS n FROM researchers)
SELECT CAST(rank AS INTEGER) AS rank, id, researcher_name, n AS total_items, CAST(ceil(n / 10.0) AS BIGINT) AS total_pages,
       2 < CAST(ceil(n / 10.0) AS BIGINT) AS has_next, true AS has_prev
FROM ranked, total WHERE rank > 10 AND rank <= 20"""
RESEARCHER_ACTIVITY_SUMMARY_SQL = """
SELECT r.id,
  (SELECT count(*) FROM posts p WHERE p.researcher_id = r.id) AS posts,
  (SELECT count(*) FROM messages m WHERE m.sender_id = r.id) AS sent,
  (SELECT count(*) FROM messages m WHERE m.recipient_id = r.id) AS received,
  (SELECT count(*) FROM runs u WHERE u.researcher_id = r.id) AS runs,
  (SELECT max(ts) FROM activity_events a WHERE a.researcher_id = r.id) AS last_event
FROM researchers r"""
LOOKUP_TARGET_RESEARCHERS_SQL = """
SELECT t.target_id, r.id IS NOT NULL AS found, r.researcher_name
FROM (SELECT DISTINCT target_id FROM activity_events WHERE kind IN ('follow', 'unfollow') AND target_id IS NOT NULL) t
LEFT JOIN researchers r ON r.id = t.target_id"""
DAILY_ACTIVITY_COUNTS_SQL = """
WITH d AS (
  SELECT CAST(timestamp AS DATE) AS day, 1 AS p, 0 AS m, 0 AS e FROM posts
  UNION ALL SELECT CAST(timestamp AS DATE), 0, 1, 0 FROM messages
  UNION ALL SELECT CAST(ts AS DATE), 0, 0, 1 FROM (SELECT DISTINCT id, ts FROM activity_events))
SELECT day, sum(p) AS posts, sum(m) AS messages, sum(e) AS events FROM d GROUP BY day"""
UNSEEN_ACTIVITY_SQL = f"""
WITH s AS (SELECT DISTINCT r.id, f.followed_id, coalesce(r.last_seen, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS seen
           FROM researchers r JOIN follows f ON f.follower_id = r.id WHERE f.followed_id <> r.id),
p AS (SELECT s.id, count(*) AS new_posts, count(DISTINCT s.followed_id) AS authors, arg_max(p.id, (p.timestamp, p.id)) AS newest_post_id
      FROM s JOIN posts p ON p.researcher_id = s.followed_id AND p.timestamp > s.seen GROUP BY s.id),
n AS (SELECT s.id, count(*) AS new_runs FROM s JOIN runs n ON n.researcher_id = s.followed_id AND n.timestamp > s.seen GROUP BY s.id)
SELECT u.id, coalesce(new_posts, 0) AS new_posts, coalesce(authors, 0) AS authors, newest_post_id, coalesce(new_runs, 0) AS new_runs, unread
FROM ({UNREAD_COUNTS_SQL}) u LEFT JOIN p USING (id) LEFT JOIN n USING (id)"""
UNREAD_COUNT_NOTIFICATIONS_SQL = """
SELECT r.id AS researcher_id, 'unread_message_count' AS name,
       CAST(count(*) FILTER (WHERE m.timestamp > coalesce(r.last_message_read_time,
                                                            TIMESTAMPTZ '1900-01-01 00:00:00+00')) AS VARCHAR) AS payload_json,
       epoch_us(max(m.timestamp)) / 1000000.0 AS timestamp
FROM researchers r JOIN messages m ON m.recipient_id = r.id GROUP BY r.id"""


def _t(spark: SparkSession, tables_dir: str, *names: str):
    return [read_table(spark, tables_dir, n) for n in names]


# ---------------------------------------------------------------- queries


def home_feed_page(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    researchers, follows, posts = _t(spark, tables_dir, "researchers", "follows", "posts")
    return network.home_feed(researchers, follows, posts, page, size)


def author_posts_first_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    (posts,) = _t(spark, tables_dir, "posts")
    return network.author_first_page(posts)


def inbox_first_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    (messages,) = _t(spark, tables_dir, "messages")
    return messaging.inbox_first_page(messages)


def unread_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    researchers, messages = _t(spark, tables_dir, "researchers", "messages")
    return messaging.unread_counts(researchers, messages)


def unread_count_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unread-count notification of every recipient, written into a new notification table
    in which it replaces any earlier notification of that researcher and name."""
    researchers, messages, events = _t(spark, tables_dir, "researchers", "messages", "notification_events")
    fresh = messaging.unread_count_notifications(researchers, messages)
    out = new_output_dir(spark, "notifications")
    fresh.write.parquet(f"{out}/unread_counts")
    fresh = spark.read.parquet(f"{out}/unread_counts")
    notification_ops.replace_notifications(notification_ops.latest_notifications(events), fresh) \
        .write.parquet(f"{out}/notifications")
    return fresh


def messages_with_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, researchers = _t(spark, tables_dir, "messages", "researchers")
    return messaging.messages_with_parties(messages, researchers)


def posts_with_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts, researchers = _t(spark, tables_dir, "posts", "researchers")
    return network.posts_with_authors(posts, researchers)


def foreign_language_posts(spark: SparkSession, tables_dir: str, locale: str = "en") -> DataFrame:
    (posts,) = _t(spark, tables_dir, "posts")
    return network.foreign_language_posts(posts, locale)


def follow_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    researchers, follows = _t(spark, tables_dir, "researchers", "follows")
    return network.follow_degrees(researchers, follows)


def post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    researchers, posts = _t(spark, tables_dir, "researchers", "posts")
    return network.post_counts(researchers, posts)


def researcher_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    researchers, posts, follows = _t(spark, tables_dir, "researchers", "posts", "follows")
    return network.researcher_profiles(researchers, posts, follows)


def avatar_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    (researchers,) = _t(spark, tables_dir, "researchers")
    return network.avatar_urls(researchers)


def follower_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    researchers, follows = _t(spark, tables_dir, "researchers", "follows")
    return network.follower_lists(researchers, follows)


def following_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every researcher, the researchers they follow, with names."""
    researchers, follows = _t(spark, tables_dir, "researchers", "follows")
    return network.following_lists(researchers, follows)


def message_pair_follow_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, follows = _t(spark, tables_dir, "messages", "follows")
    return network.message_pair_follow_flags(messages, follows)


def follow_candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    researchers, follows = _t(spark, tables_dir, "researchers", "follows")
    return network.follow_candidate_counts(researchers, follows)


def follow_suggestions(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    researchers, follows = _t(spark, tables_dir, "researchers", "follows")
    return graph.follow_suggestions(researchers, follows, seed)


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    (follows,) = _t(spark, tables_dir, "follows")
    return network.mutual_follows(follows)


def friends_of_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    (follows,) = _t(spark, tables_dir, "follows")
    return network.friends_of_friends(follows)


def follow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    researchers, follows = _t(spark, tables_dir, "researchers", "follows")
    return graph.follow_components(spark, researchers, follows)


def researcher_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every researcher's standing in the follow network; all scores together make 1."""
    researchers, follows = _t(spark, tables_dir, "researchers", "follows")
    return graph.influence(researchers, follows)


def store_researcher_directory(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Store the directory of researchers by name, whose pages ``stored_page`` then reads."""
    researchers = read_table(spark, tables_dir, "researchers").select("id", "researcher_name")
    store_listing(researchers, [F.col("researcher_name"), F.col("id")], folder)


def researcher_directory_page(spark: SparkSession, tables_dir: str, page: int = 2, size: int = 10) -> DataFrame:
    (researchers,) = _t(spark, tables_dir, "researchers")
    return network.directory_page(researchers, page, size)


def researcher_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    researchers, posts, messages, runs, activity = _t(spark, tables_dir, "researchers", "posts", "messages", "runs",
                                                      "activity_events")
    return network.activity_summary(researchers, posts, messages, runs, activity)


def lookup_target_researchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    activity, researchers = _t(spark, tables_dir, "activity_events", "researchers")
    return network.lookup_targets(activity, researchers)


def daily_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, messages and requests (each request id once) per UTC day, from one shuffle."""
    posts, messages, activity = _t(spark, tables_dir, "posts", "messages", "activity_events")
    parts = (posts.select(utc_day(F.col("timestamp")).alias("day"), F.lit("p").alias("k"))
             .unionByName(messages.select(utc_day(F.col("timestamp")).alias("day"), F.lit("m").alias("k")))
             .unionByName(activity.select("id", "ts").dropDuplicates(["id"])
                          .select(utc_day(F.col("ts")).alias("day"), F.lit("e").alias("k"))))
    return parts.groupBy("day").agg(
        F.count_if(F.col("k") == "p").alias("posts"),
        F.count_if(F.col("k") == "m").alias("messages"),
        F.count_if(F.col("k") == "e").alias("events"))


def approx_daily_active_researchers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct active researchers per UTC day, estimated with HyperLogLog++ (relative std. error ``rsd``).

    Sketches merge across tasks, so a day's work is spread over every partition holding it
    and only fixed-size registers shuffle.
    """
    (activity,) = _t(spark, tables_dir, "activity_events")
    return (activity.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.approx_count_distinct("researcher_id", rsd).cast("double").alias("active")))


APPROX_DAILY_ACTIVE_RESEARCHERS_EXACT_SQL = """
SELECT CAST(ts AS DATE) AS day, CAST(count(DISTINCT researcher_id) AS DOUBLE) AS active
FROM activity_events GROUP BY 1"""


LISTING_PAGES_SQL = """
WITH f AS (SELECT DISTINCT follower_id, followed_id FROM follows
           WHERE follower_id IN (SELECT id FROM researchers) AND followed_id IN (SELECT id FROM researchers)),
i AS (SELECT 'posts' AS listing, researcher_id AS r, id AS item, timestamp AS t, -id AS tie FROM posts
      UNION ALL SELECT 'inbox', recipient_id, id, timestamp, -id FROM messages
      UNION ALL SELECT 'runs', researcher_id, id, timestamp, -id FROM runs
      UNION ALL SELECT 'followers', followed_id, follower_id, NULL, follower_id FROM f
      UNION ALL SELECT 'following', follower_id, followed_id, NULL, followed_id FROM f),
n AS (SELECT *, row_number() OVER (PARTITION BY listing, r ORDER BY t DESC NULLS LAST, tie) AS rank,
             count(*) OVER (PARTITION BY listing, r) AS total FROM i WHERE r IN (SELECT id FROM researchers))
SELECT listing, r, CAST(ceil(rank / 10.0) AS INTEGER), CAST(rank AS INTEGER), item, total, CAST(ceil(total / 10.0) AS BIGINT) FROM n"""


def listing_pages(spark: SparkSession, tables_dir: str, page: int | None = None, size: int = 10) -> DataFrame:
    """Every page of each researcher's posts, inbox, runs, followers and followed researchers, with paging totals."""
    return network.listing_pages(*_t(spark, tables_dir, "researchers", "posts", "messages", "runs", "follows"), page, size)


def unseen_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every researcher missed since their last visit."""
    return network.unseen_activity(*_t(spark, tables_dir, "researchers", "follows", "posts", "runs", "messages"))

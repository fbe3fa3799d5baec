"""Jobs that validate records and turn (snapshot, changes) into new snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.operators import dedup, messaging, quality
from helixnet.operators import genes as gene_ops
from helixnet.operators import maintenance as ops
from helixnet.operators.profiles import patch_profiles as replay_patches
from helixnet.plans.catalog import annotation_catalog
from helixnet.plans.genes import gene_inputs
from helixnet.session import cut_lineage, glob_paths, new_output_dir
from helixnet.sources.tables import ANNOTATION_COLUMNS, read_table

DEFAULT_LOAD_TIME = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)

VALIDATE_POSTS_SQL = r"""
WITH r AS (SELECT id, concat_ws(',', CASE WHEN regexp_matches(body, '^\s*$') THEN 'blank_body' END,
                                     CASE WHEN length(body) > 140 THEN 'body_too_long' END) AS reasons
           FROM posts)
SELECT id, reasons = '' AS valid, reasons FROM r"""
VALIDATE_MESSAGES_SQL = r"""
WITH r AS (SELECT m.id, concat_ws(',', CASE WHEN regexp_matches(m.body, '^\s*$') THEN 'blank_body' END,
                                       CASE WHEN length(m.body) > 140 THEN 'body_too_long' END,
                                       CASE WHEN p.id IS NULL THEN 'unknown_recipient' END) AS reasons
           FROM messages m LEFT JOIN researchers p ON p.id = m.recipient_id)
SELECT id, reasons = '' AS valid, reasons FROM r"""
ADVANCE_MARKERS_SQL = """
WITH a AS (SELECT researcher_id, max(ts) AS seen, max(ts) FILTER (WHERE kind = 'inbox_read') AS rd
           FROM activity_events GROUP BY researcher_id)
SELECT r.id,
       CASE WHEN r.last_seen IS NULL THEN a.seen WHEN a.seen IS NULL THEN r.last_seen
            ELSE greatest(r.last_seen, a.seen) END AS last_seen,
       CASE WHEN r.last_message_read_time IS NULL THEN a.rd WHEN a.rd IS NULL THEN r.last_message_read_time
            ELSE greatest(r.last_message_read_time, a.rd) END AS last_message_read_time
FROM researchers r LEFT JOIN a ON a.researcher_id = r.id"""
APPLY_FOLLOW_EVENTS_SQL = """
WITH req AS (SELECT DISTINCT id, researcher_id AS f, target_id AS t, kind, ts FROM activity_events
             WHERE kind IN ('follow', 'unfollow')),
ok AS (SELECT * FROM req WHERE t IS NOT NULL AND (kind = 'unfollow' OR (f <> t AND f IN (SELECT id FROM researchers)
                                                                      AND t IN (SELECT id FROM researchers)))),
last AS (SELECT f, t, arg_max(kind, (ts, id)) AS k FROM ok GROUP BY f, t),
start AS (SELECT DISTINCT follower_id AS f, followed_id AS t FROM follows)
SELECT s.f AS follower_id, s.t AS followed_id FROM start s LEFT JOIN last l ON l.f = s.f AND l.t = s.t WHERE l.f IS NULL
UNION ALL SELECT f, t FROM last WHERE k = 'follow'"""
UNREAD_AFTER_READS_SQL = """
WITH a AS (SELECT researcher_id, max(ts) FILTER (WHERE kind = 'inbox_read') AS rd FROM activity_events GROUP BY 1),
r AS (SELECT r.id, CASE WHEN r.last_message_read_time IS NULL THEN a.rd WHEN a.rd IS NULL THEN r.last_message_read_time
                        ELSE greatest(r.last_message_read_time, a.rd) END AS read_time
      FROM researchers r LEFT JOIN a ON a.researcher_id = r.id)
SELECT r.id, count(m.id) AS unread FROM r LEFT JOIN messages m
  ON m.recipient_id = r.id AND m.timestamp > coalesce(r.read_time, TIMESTAMPTZ '1900-01-01 00:00:00+00')
GROUP BY r.id"""
APPEND_POSTS_SQL = r"""
WITH adds AS (SELECT DISTINCT seq, post_id AS id, json_extract_string(fields_json, '$.body') AS body,
                     json_extract_string(fields_json, '$.language') AS language,
                     TRY_CAST(json_extract(fields_json, '$.researcher_id') AS BIGINT) AS researcher_id, ts AS timestamp
              FROM change_log WHERE entity = 'post' AND op = 'add'),
ok AS (SELECT * FROM adds WHERE body IS NOT NULL AND NOT regexp_matches(body, '^\s*$') AND length(body) <= 140
         AND researcher_id IN (SELECT id FROM researchers) AND id IS NOT NULL AND id NOT IN (SELECT id FROM posts)),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM ok) WHERE n = 1)
SELECT id, body, language, timestamp, researcher_id FROM posts
UNION ALL SELECT id, body, language, timestamp, researcher_id FROM first"""
PROFILE_EDIT_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT seq, researcher_id, fields_json FROM change_log
           WHERE entity = 'researcher' AND researcher_id IN (SELECT id FROM researchers)),
s AS (SELECT seq, researcher_id, 'researcher_name' AS field, json_extract_string(fields_json, '$.researcher_name') AS value FROM p
      UNION ALL SELECT seq, researcher_id, 'email', json_extract_string(fields_json, '$.email') FROM p),
v AS (SELECT * FROM s WHERE value IS NOT NULL),
h AS (SELECT id, 'researcher_name' AS field, researcher_name AS value FROM researchers
      UNION ALL SELECT id, 'email', email FROM researchers),
c AS (SELECT v.*, CASE WHEN EXISTS (SELECT 1 FROM h WHERE h.field = v.field AND h.value = v.value AND h.id <> v.researcher_id)
                       THEN 'taken'
                       WHEN EXISTS (SELECT 1 FROM v o WHERE o.field = v.field AND o.value = v.value AND o.seq < v.seq
                                                        AND o.researcher_id <> v.researcher_id)
                       THEN 'batch_duplicate' END AS reason FROM v)
SELECT seq, researcher_id, field, value, reason FROM c WHERE reason IS NOT NULL"""


def _quarantine(spark: SparkSession, checked: DataFrame, job: str) -> DataFrame:
    """Write checked rows split by verdict (valid=true / valid=false folders) and return them."""
    out = new_output_dir(spark, job)
    checked.write.partitionBy("valid").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select(*checked.columns)


def validate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quarantine(spark, quality.validate_posts(read_table(spark, tables_dir, "posts")), "checked_posts")


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = quality.validate_messages(read_table(spark, tables_dir, "messages"),
                                        read_table(spark, tables_dir, "researchers"))
    return _quarantine(spark, checked, "checked_messages")


def validate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quarantine(spark, quality.validate_profiles(read_table(spark, tables_dir, "researchers")),
                       "checked_profiles")


def profile_edit_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    researchers = read_table(spark, tables_dir, "researchers")
    return quality.profile_edit_conflicts(researchers, quality.profile_patches(read_table(spark, tables_dir, "change_log")))


def patch_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply profile patches; write the new profile snapshot and the refused patches; return the snapshot."""
    researchers = read_table(spark, tables_dir, "researchers")
    patches = quality.profile_patches(read_table(spark, tables_dir, "change_log"))
    snapshot, refused = replay_patches(spark, researchers, patches)
    out = new_output_dir(spark, "profiles")
    snapshot.write.parquet(f"{out}/researchers")
    refused.write.parquet(f"{out}/refused_patches")
    return spark.read.parquet(f"{out}/researchers")


def advance_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    researchers = read_table(spark, tables_dir, "researchers")
    snapshot = ops.advance_markers(researchers, read_table(spark, tables_dir, "activity_events"))
    out = new_output_dir(spark, "profiles")
    snapshot.write.parquet(out)
    return spark.read.parquet(out).select("id", "last_seen", "last_message_read_time")


def apply_follow_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay follow requests; write the new edges and the refused-request counts; return the edges."""
    researchers = read_table(spark, tables_dir, "researchers")
    screened = ops.screen_follow_requests(ops.follow_requests(read_table(spark, tables_dir, "activity_events")),
                                       researchers)
    out = new_output_dir(spark, "follows")
    screened.write.parquet(f"{out}/_screened")
    screened = spark.read.parquet(f"{out}/_screened")
    ops.apply_follow_requests(read_table(spark, tables_dir, "follows"), screened).write.parquet(f"{out}/follows")
    screened.filter(F.col("refusal").isNotNull()).groupBy(F.col("refusal").alias("reason")) \
        .agg(F.count(F.lit(1)).alias("requests")).write.parquet(f"{out}/refused_counts")
    return spark.read.parquet(f"{out}/follows")


def append_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append accepted new posts; write the new posts table and the refused adds; return the table."""
    posts = read_table(spark, tables_dir, "posts")
    screened = ops.screen_post_adds(posts, read_table(spark, tables_dir, "researchers"),
                                 ops.post_adds(read_table(spark, tables_dir, "change_log")))
    out = new_output_dir(spark, "posts")
    screened.write.parquet(f"{out}/_screened")
    screened = spark.read.parquet(f"{out}/_screened")
    ops.append_posts(posts, screened).write.parquet(f"{out}/posts")
    screened.filter(F.col("refusal").isNotNull()).write.parquet(f"{out}/refused_adds")
    return spark.read.parquet(f"{out}/posts")


def update_annotation_catalog(spark: SparkSession, store: str, requests: DataFrame) -> DataFrame:
    """Apply the requests that ``store`` has not seen yet to its newest annotation catalog; return their report.

    Each call writes its report and then the new catalog into a new ``step=<number>`` folder,
    which counts once the catalog is complete. Requests applied earlier are known by their seq
    in those reports, so applying them again writes nothing.
    """
    steps = sorted(p.removesuffix("/gene_annotation/_SUCCESS") for p in glob_paths(spark, f"{store}/step=*/gene_annotation/_SUCCESS"))
    reports = [p for step in steps for p in glob_paths(spark, f"{step}/requests")]
    if reports:
        requests = requests.join(spark.read.parquet(*reports).select("seq"), "seq", "left_anti")
        if requests.isEmpty():
            return spark.read.parquet(*reports).limit(0)
    report, snapshot = ops.upsert_annotations(spark.read.parquet(f"{steps[-1]}/gene_annotation").drop("pid_suffix"), requests)
    taken = [int(p.rsplit("=", 1)[1]) for p in glob_paths(spark, f"{store}/step=*")]
    step = f"{store}/step={max(taken) + 1:010d}"
    report.write.parquet(f"{step}/requests")
    snapshot.write.parquet(f"{step}/gene_annotation")
    return spark.read.parquet(f"{step}/requests")


def upsert_annotations(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Load the annotation catalog, apply the annotation change requests to it, and return what became of each."""
    _, a = gene_inputs(spark, tables_dir)
    store = new_output_dir(spark, "annotation_catalog")
    annotation_catalog(a, loaded_at).write.parquet(f"{store}/step={0:010d}/gene_annotation")
    return update_annotation_catalog(spark, store, ops.annotation_requests(read_table(spark, tables_dir, "change_log")))


def refresh_report(genes: DataFrame, annotations: DataFrame, requests: DataFrame, report: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Carry annotation change requests through to the final gene report, and write the new report to ``output_dir``.

    ``genes`` and ``annotations`` are cleaned rows, ``report`` the final rows made of them. Only genes that
    a request names are joined again. Returns (changes, annotations): the report rows gained and lost,
    and the annotations after the requests.
    """
    spark = genes.sparkSession
    named = cut_lineage(requests.select("gene_stable_id").filter("gene_stable_id IS NOT NULL").distinct())
    touched = annotation_catalog(annotations.join(named, "gene_stable_id", "left_semi"), DEFAULT_LOAD_TIME)
    _, updated = ops.upsert_annotations(cut_lineage(touched.drop("pid_suffix")), requests)
    updated = cut_lineage(dedup.distinct_rows(gene_ops.clean_annotations(updated.select(*ANNOTATION_COLUMNS))))
    again = dedup.distinct_rows(genes.join(named, "gene_stable_id", "left_semi"))
    after = gene_ops.final_rows(gene_ops.join_genes_annotations(again, updated))
    before = cut_lineage(report.join(named, "gene_stable_id", "left_semi").select(*after.columns))
    report.join(named, "gene_stable_id", "left_anti").select(*after.columns).unionByName(after).write.parquet(f"{output_dir}/final_results")
    changes = after.subtract(before).withColumn("change", F.lit("gained")).unionByName(before.subtract(after).withColumn("change", F.lit("lost")))
    changes.select("change", *after.columns).write.parquet(f"{output_dir}/changes")
    return spark.read.parquet(f"{output_dir}/changes"), annotations.join(named, "gene_stable_id", "left_anti").unionByName(updated)


def refresh_gene_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that the final gene report gains and loses by the committed annotation changes."""
    genes, annotations = gene_inputs(spark, tables_dir)
    report = gene_ops.final_rows(gene_ops.join_genes_annotations(dedup.distinct_rows(genes), dedup.distinct_rows(annotations)))
    requests = ops.annotation_requests(read_table(spark, tables_dir, "change_log"))
    return refresh_report(genes, annotations, requests, cut_lineage(report), new_output_dir(spark, "gene_results"))[0]


SEND_MESSAGES_SQL = r"""
WITH r AS (SELECT m.*, coalesce(p.last_message_read_time, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS read_time,
                  coalesce(NOT regexp_matches(body, '^\s*$') AND length(body) <= 140 AND p.id IS NOT NULL
                           AND sender_id IN (SELECT id FROM researchers), false) AS sent
           FROM messages m LEFT JOIN researchers p ON p.id = m.recipient_id)
SELECT id, recipient_id, sent, CASE WHEN sent THEN count(*) FILTER (WHERE sent AND timestamp > read_time)
                                                   OVER (PARTITION BY recipient_id ORDER BY timestamp, id) END AS unread FROM r"""


def send_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send every message of the table as a batch of requests into an empty message table.

    Writes the sent messages, the refused requests with their reasons, and one unread-count
    notification per recipient; returns each request with the recipient's count right after it.
    """
    requests, researchers = read_table(spark, tables_dir, "messages"), read_table(spark, tables_dir, "researchers")
    screened = cut_lineage(messaging.screen_new_messages(requests.limit(0), researchers, requests))
    out = new_output_dir(spark, "sent_messages")
    messaging.append_messages(requests.limit(0), screened).write.parquet(f"{out}/messages")
    screened.filter(F.col("refusal").isNotNull()).write.parquet(f"{out}/refused")
    messaging.running_unread(screened, researchers).write.parquet(f"{out}/requests")
    handled = spark.read.parquet(f"{out}/requests")
    messaging.last_unread_notifications(handled).write.parquet(f"{out}/notifications")
    return handled.select("id", "recipient_id", "sent", "unread")


# Columns that must name a row of another table.
REFERENCES = (("follows", "follower_id", "researchers"), ("follows", "followed_id", "researchers"), ("posts", "researcher_id", "researchers"),
              ("messages", "sender_id", "researchers"), ("messages", "recipient_id", "researchers"), ("tasks", "researcher_id", "researchers"),
              ("runs", "researcher_id", "researchers"), ("run_results", "run_id", "runs"))
ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', {column}, count(*) FROM {'(SELECT DISTINCT * FROM follows)' if table == 'follows' else table} AS t "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {target}) GROUP BY {column}" for table, column, target in REFERENCES)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to researchers or runs that don't exist, which a database with foreign keys would refuse."""
    tables = {name: read_table(spark, tables_dir, name) for name in {n for table, _, target in REFERENCES for n in (table, target)}}
    tables["follows"] = tables["follows"].distinct()
    return quality.orphan_references(tables, REFERENCES)

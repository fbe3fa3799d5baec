"""Notification table, browser polling, payload decoding and task progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixnet.operators import notifications as ops
from helixnet.session import new_output_dir
from helixnet.sources.tables import read_table

LATEST_NOTIFICATIONS_SQL = """
SELECT researcher_id, name, id, timestamp, payload_json FROM (
  SELECT *, row_number() OVER (PARTITION BY researcher_id, name ORDER BY timestamp DESC, id DESC) AS n
  FROM notification_events) WHERE n = 1"""
NOTIFICATIONS_SINCE_SQL = """
SELECT researcher_id, name, timestamp, payload_json,
       CAST(row_number() OVER (PARTITION BY researcher_id ORDER BY timestamp, id) AS INTEGER) AS rank
FROM (""" + LATEST_NOTIFICATIONS_SQL + """) WHERE timestamp > 1735689600.0"""
DECODE_NOTIFICATION_PAYLOADS_SQL = """
WITH p AS (SELECT DISTINCT id, payload_json AS j FROM notification_events),
v AS (SELECT id, j, json_valid(j) AND json_type(j) IN ('UBIGINT', 'BIGINT') AS is_int,
             json_valid(j) AND json_type(j) = 'OBJECT' AS is_obj FROM p)
SELECT id,
  CASE WHEN is_int THEN CAST(CAST(j AS JSON) AS BIGINT) END AS count,
  CASE WHEN is_obj AND json_type(j, '$.task_id') = 'VARCHAR' THEN json_extract_string(j, '$.task_id') END AS task_id,
  CASE WHEN is_obj AND json_type(j, '$.progress') IN ('UBIGINT', 'BIGINT')
       THEN CAST(json_extract(j, '$.progress') AS BIGINT) END AS progress
FROM v"""
OPEN_TASKS_SQL = "SELECT id, researcher_id, name, description FROM tasks WHERE NOT complete"
TASK_PROGRESS_SQL = """
WITH r AS (
  SELECT DISTINCT id, timestamp, json_extract_string(payload_json, '$.task_id') AS task_id,
         CAST(json_extract(payload_json, '$.progress') AS BIGINT) AS progress
  FROM notification_events
  WHERE name = 'task_progress' AND json_valid(payload_json) AND json_type(payload_json) = 'OBJECT'
    AND json_type(payload_json, '$.task_id') = 'VARCHAR'
    AND json_type(payload_json, '$.progress') IN ('UBIGINT', 'BIGINT')),
last AS (SELECT task_id, arg_max(progress, (timestamp, id)) AS reported, bool_or(progress >= 100) AS reached
         FROM r GROUP BY task_id)
SELECT t.id AS task_id, t.researcher_id, l.reported,
       CASE WHEN t.complete THEN 100 ELSE coalesce(l.reported, 0) END AS progress,
       t.complete OR coalesce(l.reached, false) AS done
FROM tasks t LEFT JOIN last l ON l.task_id = t.id"""


def latest_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current notification table; the job form writes it to the work folder."""
    return ops.latest_notifications(read_table(spark, tables_dir, "notification_events"))


def write_latest_notifications(spark: SparkSession, events: DataFrame, output_dir: str) -> DataFrame:
    ops.latest_notifications(events).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def store_latest_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_latest_notifications(spark, read_table(spark, tables_dir, "notification_events"),
                                      new_output_dir(spark, "notifications"))


def notifications_since(spark: SparkSession, tables_dir: str, since: float = 1735689600.0) -> DataFrame:
    return ops.notifications_since(latest_notifications(spark, tables_dir), since)


def decode_notification_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decode_notification_payloads(read_table(spark, tables_dir, "notification_events"))


def open_tasks(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    return ops.open_tasks(read_table(spark, tables_dir, "tasks"), name)


def task_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.task_progress(read_table(spark, tables_dir, "tasks"),
                             read_table(spark, tables_dir, "notification_events"))

"""Notifications and background-task progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixnet.functions.payloads import decode_payload

TASK_PROGRESS = "task_progress"


def latest_notifications(events: DataFrame) -> DataFrame:
    """Newest event per (researcher, name) by (timestamp, id); replays and arrival order do not matter.

    ``max(struct(timestamp, id, payload))`` is an ordinary partial aggregate, so each task
    reduces its events before the shuffle however hot a researcher is.
    """
    latest = events.groupBy("researcher_id", "name").agg(
        F.max(F.struct("timestamp", "id", "payload_json")).alias("_n"))
    return latest.select("researcher_id", "name", F.col("_n.id").alias("id"),
                         F.col("_n.timestamp").alias("timestamp"), F.col("_n.payload_json").alias("payload_json"))


def replace_notifications(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """The notification table with each ``fresh`` (researcher_id, name, timestamp, payload_json)
    row replacing any current row of the same researcher and name."""
    kept = current.join(fresh.select("researcher_id", "name"), ["researcher_id", "name"], "left_anti")
    return kept.unionByName(fresh.select("researcher_id", "name", F.lit(None).cast("bigint").alias("id"), "timestamp",
                                         "payload_json"))


def notifications_since(current: DataFrame, since: float = 1735689600.0) -> DataFrame:
    newer = current.filter(F.col("timestamp") > F.lit(since))
    w = Window.partitionBy("researcher_id").orderBy("timestamp", "id")
    return newer.select("researcher_id", "name", "timestamp", "payload_json",
                        F.row_number().over(w).cast("int").alias("rank"))


def decode_notification_payloads(events: DataFrame) -> DataFrame:
    one = events.dropDuplicates(["id"])
    d = decode_payload(F.col("payload_json"))
    return one.select("id", d["count"].alias("count"), d["task_id"].alias("task_id"), d["progress"].alias("progress"))


def open_tasks(tasks: DataFrame, name: str | None = None) -> DataFrame:
    pending = tasks.filter(~F.col("complete"))
    if name is not None:
        pending = pending.filter(F.col("name") == name)
    return pending.select("id", "researcher_id", "name", "description")


def task_reports(events: DataFrame) -> DataFrame:
    """Valid progress reports: (task_id, progress, timestamp, id)."""
    d = decode_payload(F.col("payload_json"))
    return (events.filter(F.col("name") == TASK_PROGRESS)
            .select(d["task_id"].alias("task_id"), d["progress"].alias("progress"), "timestamp", "id")
            .filter(F.col("task_id").isNotNull() & F.col("progress").isNotNull()))


def report_summary(reports: DataFrame) -> DataFrame:
    """Per task: the latest report's progress and whether any report reached 100."""
    return reports.groupBy("task_id").agg(
        F.max(F.struct("timestamp", "id", "progress")).alias("_last"),
        F.bool_or(F.col("progress") >= 100).alias("_reached"))


def task_progress_from_summary(tasks: DataFrame, summary: DataFrame) -> DataFrame:
    joined = tasks.select(F.col("id").alias("task_id"), "researcher_id", "complete").join(summary, "task_id", "left")
    reported = F.col("_last.progress")
    return joined.select(
        "task_id", "researcher_id", reported.alias("reported"),
        F.when(F.col("complete"), F.lit(100).cast("bigint")).otherwise(F.coalesce(reported, F.lit(0).cast("bigint")))
        .alias("progress"),
        (F.col("complete") | F.coalesce(F.col("_reached"), F.lit(False))).alias("done"))


def task_progress(tasks: DataFrame, events: DataFrame) -> DataFrame:
    return task_progress_from_summary(tasks, report_summary(task_reports(events)))

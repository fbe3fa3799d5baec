"""Streams over the notification write log: current notifications and task progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from helixnet.operators import notifications as ops
from helixnet.streaming.common import compact, read_batches, run_until_caught_up, stream_table

EVENT_SCHEMA = StructType([
    StructField("id", LongType()), StructField("researcher_id", LongType()), StructField("name", StringType()),
    StructField("timestamp", DoubleType()), StructField("payload_json", StringType()),
])
CURRENT_SCHEMA = StructType([
    StructField("researcher_id", LongType()), StructField("name", StringType()), StructField("id", LongType()),
    StructField("timestamp", DoubleType()), StructField("payload_json", StringType()),
])
SUMMARY_SCHEMA = StructType([
    StructField("task_id", StringType()),
    StructField("_last", StructType([StructField("timestamp", DoubleType()), StructField("id", LongType()),
                                     StructField("progress", LongType())])),
    StructField("_reached", BooleanType()),
])


def run_notification_stream(spark: SparkSession, source_root: str, out_dir: str) -> None:
    """Keep the newest notification per (researcher, name) as writes stream in.

    The aggregate is a running max of (timestamp, id, payload), so replayed rows and late
    rows can never replace a newer event, and no event is dropped for lateness. Each
    micro-batch emits the keys it changed under ``<out_dir>/changes``, where a browser
    poll can read everything after its cursor.
    """
    events = stream_table(spark, source_root, "notification_events", EVENT_SCHEMA)
    run_until_caught_up(ops.latest_notifications(events), f"{out_dir}/changes", f"{out_dir}/_checkpoint")


def current_notifications(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fold the emitted changes into the current table (the newest emitted state per key wins)."""
    changes = read_batches(spark, f"{out_dir}/changes", CURRENT_SCHEMA)
    return ops.latest_notifications(changes.drop("batch_id"))


def changes_after(spark: SparkSession, out_dir: str, cursor_batch: int) -> DataFrame:
    """Rows emitted after micro-batch ``cursor_batch``: what a poll with that cursor receives."""
    return read_batches(spark, f"{out_dir}/changes", CURRENT_SCHEMA).filter(F.col("batch_id") > cursor_batch)


def run_task_progress_stream(spark: SparkSession, source_root: str, out_dir: str) -> None:
    """Keep each task's latest report and whether any report reached 100."""
    events = stream_table(spark, source_root, "notification_events", EVENT_SCHEMA)
    run_until_caught_up(ops.report_summary(ops.task_reports(events)), f"{out_dir}/changes", f"{out_dir}/_checkpoint")


def current_task_progress(spark: SparkSession, out_dir: str, tasks: DataFrame) -> DataFrame:
    changes = read_batches(spark, f"{out_dir}/changes", SUMMARY_SCHEMA)
    summary = changes.groupBy("task_id").agg(F.max("_last").alias("_last"), F.bool_or("_reached").alias("_reached"))
    return ops.task_progress_from_summary(tasks, summary)


def _fold_notifications(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("researcher_id", "name").agg(
        F.max(F.struct("timestamp", "id", "payload_json")).alias("_n"), F.max("batch_id").alias("batch_id"))
    return latest.select("researcher_id", "name", F.col("_n.id").alias("id"), F.col("_n.timestamp").alias("timestamp"),
                         F.col("_n.payload_json").alias("payload_json"), "batch_id")


def compact_notifications(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the emitted changes into one snapshot row per (researcher, name)."""
    return compact(spark, f"{out_dir}/changes", CURRENT_SCHEMA, _fold_notifications)


def _fold_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("task_id").agg(F.max("_last").alias("_last"), F.bool_or("_reached").alias("_reached"),
                                       F.max("batch_id").alias("batch_id"))


def compact_task_progress(spark: SparkSession, out_dir: str) -> int | None:
    return compact(spark, f"{out_dir}/changes", SUMMARY_SCHEMA, _fold_summary)

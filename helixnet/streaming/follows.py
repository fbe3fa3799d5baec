"""Stream of follow and unfollow requests kept as the current edge set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from helixnet.operators import maintenance as ops
from helixnet.streaming.common import compact, read_batches, run_until_caught_up, stream_table

ACTIVITY_SCHEMA = StructType([
    StructField("id", LongType()), StructField("researcher_id", LongType()), StructField("kind", StringType()),
    StructField("target_id", LongType()), StructField("ts", TimestampType()),
])
DECISION_SCHEMA = StructType([
    StructField("follower_id", LongType()), StructField("followed_id", LongType()),
    StructField("_last", StructType([StructField("ts", TimestampType()), StructField("id", LongType()),
                                     StructField("on", BooleanType())])),
])


def run_follow_stream(spark: SparkSession, source_root: str, researchers: DataFrame, out_dir: str) -> None:
    """Per pair, keep the valid request with the greatest (ts, id).

    Validity needs only the static researchers table (a stream-static join); the running
    max makes late and replayed requests harmless.
    """
    activity = stream_table(spark, source_root, "activity_events", ACTIVITY_SCHEMA)
    screened = ops.screen_follow_requests(
        activity.filter(F.col("kind").isin("follow", "unfollow"))
        .select("id", "ts", "kind", F.col("researcher_id").alias("follower_id"), F.col("target_id").alias("followed_id")),
        researchers)
    decisions = (screened.filter(F.col("refusal").isNull()).groupBy("follower_id", "followed_id")
                 .agg(F.max(F.struct("ts", "id", (F.col("kind") == "follow").alias("on"))).alias("_last")))
    run_until_caught_up(decisions, f"{out_dir}/changes", f"{out_dir}/_checkpoint")


def current_edges(spark: SparkSession, out_dir: str, start_edges: DataFrame) -> DataFrame:
    decided = read_batches(spark, f"{out_dir}/changes", DECISION_SCHEMA) \
        .groupBy("follower_id", "followed_id").agg(F.max("_last").alias("_last"))
    start = start_edges.select("follower_id", "followed_id").dropDuplicates()
    kept = start.join(decided, ["follower_id", "followed_id"], "left_anti")
    return kept.unionByName(decided.filter(F.col("_last.on")).select("follower_id", "followed_id"))


def compact_edges(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the emitted decisions into one row per pair."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("follower_id", "followed_id").agg(F.max("_last").alias("_last"), F.max("batch_id").alias("batch_id"))
    return compact(spark, f"{out_dir}/changes", DECISION_SCHEMA, fold)

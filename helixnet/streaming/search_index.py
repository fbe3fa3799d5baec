"""The post search index kept in step with the committed post changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from helixnet.operators import search as ops
from helixnet.plans import post_index
from helixnet.streaming.common import run_until_caught_up, stream_table

CHANGE_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("entity", StringType()), StructField("op", StringType()),
    StructField("post_id", LongType()), StructField("researcher_id", LongType()), StructField("ts", TimestampType()),
    StructField("fields_json", StringType()),
])


def run_search_index_stream(spark: SparkSession, source_root: str, posts: DataFrame, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Apply each micro-batch of post changes to a stored index of ``posts``.

    A micro-batch reads the history of the buckets that its posts are in, and no others, and adds
    the changed posts as one segment. A changed post is indexed anew from every change seen so far
    for it, in seq order, so late changes land in order and a late update can't revive a deleted
    post. The index remembers the last batch applied, so a replayed one changes nothing.
    """
    if not post_index.current_version(spark, out_dir):
        post_index.create_index(posts, out_dir)
    changes = ops.post_changes(stream_table(spark, source_root, "change_log", CHANGE_SCHEMA, max_files_per_trigger))
    run_until_caught_up(changes, out_dir, f"{out_dir}/_checkpoint", "append",
                        lambda batch, batch_id: post_index.update_index(spark, out_dir, batch, batch_id))

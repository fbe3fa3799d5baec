"""Per-author post export documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixnet.functions.payloads import task_payload
from helixnet.functions.times import epoch_seconds, iso_utc
from helixnet.operators.paging import all_pages


def document_parts(posts: DataFrame, size: int = 1000) -> DataFrame:
    """(researcher_id, part, parts, document): each author's posts oldest first, ties by post id, ``size`` per document.

    A document is {"posts": [{"body", "timestamp"}, ...]}. Posts are placed by one distributed sort, so no
    task holds more than a part of a very active author's posts.
    """
    placed = all_pages(posts.select("researcher_id", "timestamp", "id", "body"), "researcher_id", [F.col("timestamp"), F.col("id")], size)
    grouped = placed.groupBy("researcher_id", F.col("page").alias("part"), F.col("total_pages").alias("parts")).agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "id", "body"))).alias("_p"))
    items = F.transform("_p", lambda x: F.struct(x["body"].alias("body"), iso_utc(x["timestamp"], "Z").alias("timestamp")))
    return grouped.select("researcher_id", "part", "parts", F.to_json(F.struct(items.alias("posts"))).alias("document"))


def whole_documents(parts: DataFrame) -> DataFrame:
    """(researcher_id, document): the parts of each author's export as one document."""
    inner = F.substring("document", len('{"posts":[') + 1, F.length("document") - len('{"posts":[]}'))
    in_order = F.sort_array(F.collect_list(F.struct("part", inner.alias("posts"))))
    return parts.groupBy("researcher_id").agg(in_order.alias("_p")).select(
        "researcher_id", F.concat(F.lit('{"posts":['), F.array_join("_p.posts", ","), F.lit("]}")).alias("document"))


def export_progress(authors: DataFrame, progress: int, at) -> DataFrame:
    """The notification that each author's export has come to ``progress`` percent, 100 at most."""
    task = F.concat(F.lit("export_posts-"), F.col("researcher_id").cast("string"))
    return authors.select("researcher_id", F.lit("task_progress").alias("name"), task_payload(task, F.lit(min(progress, 100))).alias("payload_json"),
                          epoch_seconds(F.lit(at).cast("timestamp")).alias("timestamp"))

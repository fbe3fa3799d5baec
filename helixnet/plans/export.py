"""Post export and language detection jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from helixnet.operators import export, language
from helixnet.session import new_output_dir
from helixnet.sources.tables import read_table

EXPORT_POSTS_JSON_SQL = """
SELECT researcher_id, to_json({'posts': list({'body': body,
    'timestamp': strftime(timestamp, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(timestamp) % 1000000 <> 0
        THEN '.' || lpad(CAST(epoch_us(timestamp) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || 'Z'}
    ORDER BY timestamp, id)}) AS document
FROM posts GROUP BY researcher_id"""


# Longer strings come back from a JSON file as a row of nulls unless the reader is told to take them.
LONGEST_STRING = (1 << 31) - 1


def write_post_exports(spark: SparkSession, posts: DataFrame, output_dir: str) -> DataFrame:
    """Write each author's posts as JSON documents of bounded size (JSON lines), and each export's progress before and after.

    Returns one whole document per author.
    """
    def report(authors: DataFrame, progress: int) -> None:
        export.export_progress(authors, progress, dt.datetime.now(dt.timezone.utc)).write.mode("append").parquet(f"{output_dir}/progress")

    report(posts.select("researcher_id").distinct(), 0)
    export.document_parts(posts).write.json(f"{output_dir}/documents")
    parts = spark.read.schema("researcher_id long, part int, parts long, document string").option("maxStringLen", LONGEST_STRING) \
        .json(f"{output_dir}/documents")
    report(parts.filter("part = parts").select("researcher_id"), 100)
    return export.whole_documents(parts)


def export_posts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_post_exports(spark, read_table(spark, tables_dir, "posts"), new_output_dir(spark, "post_exports"))


def detect_post_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language.detect_missing_languages(read_table(spark, tables_dir, "posts"))

"""Preparing the stored tables for a SQL database: its schema's rules are checked before any row is sent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.functions.rules import reasons, too_long, with_verdict
from helixnet.operators.quality import ABOUT_LIMIT, BODY_LIMIT, EMAIL_LIMIT, NAME_LIMIT
from helixnet.plans.maintenance import REFERENCES
from helixnet.session import cut_lineage, new_output_dir
from helixnet.sources import jdbc
from helixnet.sources.tables import RESULT_COLUMNS, read_table

# Column lengths of the database, in Unicode code points. A table comes after those that it refers to.
TEXT_LIMITS = {
    "researchers": {"researcher_name": NAME_LIMIT, "email": EMAIL_LIMIT, "about_me": ABOUT_LIMIT},
    "runs": {"pipeline_name": 140, "pipeline_type": 140, "output_dir": 120, "status": 50},
    "follows": {},
    "posts": {"body": BODY_LIMIT, "language": 5},
    "messages": {"body": BODY_LIMIT},
    "tasks": {"id": 36, "name": 128, "description": 128},
    "run_results": dict.fromkeys(RESULT_COLUMNS, 128) | {"gene_type": 64, "pid_suffix": 64, "wikigene_name": 256, "gene_description": 1024},
}
REQUIRED = {"run_results": ("gene_type", "gene_name")}
UNIQUE = {"researchers": ("researcher_name", "email"), "runs": ("output_dir",)}

REFUSED_SQL_ROWS_SQL = """
WITH people AS (
    SELECT id, concat_ws(',', CASE WHEN length(researcher_name) > 64 OR length(email) > 120 OR length(about_me) > 140 THEN 'too_long' END,
        CASE WHEN id > min(id) OVER (PARTITION BY researcher_name) OR id > min(id) OVER (PARTITION BY email) THEN 'taken' END) AS reasons
    FROM researchers),
known AS (SELECT id FROM people WHERE reasons = ''),
history AS (
    SELECT id, concat_ws(',', CASE WHEN length(pipeline_name) > 140 OR length(pipeline_type) > 140 OR length(output_dir) > 120 OR length(status) > 50
                                   THEN 'too_long' END,
        CASE WHEN id > min(id) OVER (PARTITION BY output_dir) THEN 'taken' END,
        CASE WHEN researcher_id NOT IN (FROM known) THEN 'orphan' END) AS reasons
    FROM runs),
checked AS (
    SELECT 'researchers' AS "table", id::VARCHAR AS row_id, reasons FROM people
    UNION ALL SELECT 'runs', id::VARCHAR, reasons FROM history
    UNION ALL SELECT DISTINCT 'follows', follower_id || ':' || followed_id,
        CASE WHEN follower_id IN (FROM known) AND followed_id IN (FROM known) THEN '' ELSE 'orphan' END FROM follows
    UNION ALL SELECT 'posts', id::VARCHAR, concat_ws(',', CASE WHEN length(body) > 140 OR length(language) > 5 THEN 'too_long' END,
        CASE WHEN researcher_id NOT IN (FROM known) THEN 'orphan' END) FROM posts
    UNION ALL SELECT 'messages', id::VARCHAR, concat_ws(',', CASE WHEN length(body) > 140 THEN 'too_long' END,
        CASE WHEN sender_id NOT IN (FROM known) OR recipient_id NOT IN (FROM known) THEN 'orphan' END) FROM messages
    UNION ALL SELECT 'tasks', id, concat_ws(',', CASE WHEN length(id) > 36 OR length(name) > 128 OR length(description) > 128 THEN 'too_long' END,
        CASE WHEN researcher_id NOT IN (FROM known) THEN 'orphan' END) FROM tasks
    UNION ALL SELECT 'run_results', id::VARCHAR, concat_ws(',',
        CASE WHEN greatest(length(gene_stable_id), length(gene_name), length(hgnc_name), length(hgnc_id), length(panther_id), length(tigrfam_id)) > 128
               OR greatest(length(gene_type), length(pid_suffix)) > 64 OR length(wikigene_name) > 256 OR length(gene_description) > 1024 THEN 'too_long' END,
        CASE WHEN gene_type IS NULL OR gene_name IS NULL THEN 'missing' END,
        CASE WHEN run_id NOT IN (SELECT id FROM history WHERE reasons = '') THEN 'orphan' END) FROM run_results)
FROM checked WHERE reasons <> ''"""


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def check_for_database(name: str, rows: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of table ``name`` with ``valid`` and the ``reasons`` for which the database would refuse them.

    ``accepted`` has the accepted rows of the tables that this one refers to. A null refers to nothing and is accepted.
    """
    columns, flags = rows.columns, {"taken": [], "orphan": []}
    for column in UNIQUE.get(name, ()):
        # Only values that several rows share are joined; stored first, so that the join can split a frequent one.
        first = cut_lineage(rows.groupBy(column).agg(F.min("id").alias(f"_first_{column}"), F.count(F.lit(1)).alias("_rows"))
                            .filter("_rows > 1").drop("_rows"))
        rows = rows.join(first, column, "left")
        flags["taken"].append(F.coalesce(F.col("id") > F.col(f"_first_{column}"), F.lit(False)))
    for column, target in [(c, t) for table, c, t in REFERENCES if table == name]:
        known = accepted[target].select(F.col("id").alias(column), F.lit(True).alias(f"_known_{column}"))
        rows = rows.join(known, column, "left")
        flags["orphan"].append(F.col(column).isNotNull() & F.col(f"_known_{column}").isNull())
    valid, found = with_verdict(reasons(
        (_any([too_long(F.col(c), limit) for c, limit in TEXT_LIMITS[name].items()]), "too_long"),
        (_any([F.col(c).isNull() for c in REQUIRED.get(name, ())]), "missing"),
        *[(_any(conditions), reason) for reason, conditions in flags.items()]))
    return rows.select(*columns, valid.alias("valid"), found.alias("reasons"))


def split_for_database(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split ``tables`` into rows that the database accepts, per table, and a list of refused ones (table, row_id, reasons).

    Each table is written once under ``output_dir``, with its accepted and refused rows in folders of their own. Rows
    that refer to a refused row are refused too. A repeated follow edge is one row.
    """
    accepted, refused = {}, []
    for name in TEXT_LIMITS:
        rows = tables[name].distinct() if name == "follows" else tables[name]
        checked = check_for_database(name, rows, accepted)
        checked.write.partitionBy("valid").parquet(f"{output_dir}/{name}")
        stored = spark.read.schema(checked.schema).parquet(f"{output_dir}/{name}")
        accepted[name] = stored.filter("valid").select(*rows.columns)
        row_id = F.concat_ws(":", "follower_id", "followed_id") if name == "follows" else F.col("id").cast("string")
        refused.append(stored.filter("NOT valid").select(F.lit(name).alias("table"), row_id.alias("row_id"), "reasons"))
    return accepted, reduce(DataFrame.unionByName, refused)


def prepare_sql_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored tables that the SQL schema would refuse; the accepted ones are written apart, ready to send."""
    tables = {name: read_table(spark, tables_dir, name) for name in TEXT_LIMITS}
    return split_for_database(spark, tables, new_output_dir(spark, "sql_load"))[1]


def load_database(spark: SparkSession, tables_dir: str, url: str, properties: dict | None = None) -> DataFrame:
    """Send every accepted row to the database at ``url``, referred tables first; returns the refused rows."""
    tables = {name: read_table(spark, tables_dir, name) for name in TEXT_LIMITS}
    accepted, refused = split_for_database(spark, tables, new_output_dir(spark, "sql_load"))
    jdbc.export_tables(accepted, url, properties=properties)
    return refused

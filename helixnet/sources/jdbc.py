"""Bulk copy of the stored tables to and from a SQL database named by a JDBC URL.

The database keeps the application's column names: the runs table stores its owner as
``fk_pipeline_run_researcher_id`` and run results their run as ``fk_pipeline_result_run_id``.
Reads are split into ``num_partitions`` id ranges so the copy runs in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stored column name -> database column name, per table.
DATABASE_NAMES = {
    "runs": {"researcher_id": "fk_pipeline_run_researcher_id"},
    "run_results": {"run_id": "fk_pipeline_result_run_id"},
}
# Table name in the database for each stored table.
DATABASE_TABLES = {
    "researchers": "researcher", "follows": "followers", "posts": "post", "messages": "message",
    "runs": "pipeline_run", "run_results": "pipeline_result", "tasks": "task", "notifications": "notification",
    "genes": "gene", "annotations": "gene_annotation",
}


def to_database_columns(name: str, df: DataFrame) -> DataFrame:
    renames = DATABASE_NAMES.get(name, {})
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])


def from_database_columns(name: str, df: DataFrame) -> DataFrame:
    back = {v: k for k, v in DATABASE_NAMES.get(name, {}).items()}
    return df.select(*[F.col(c).alias(back.get(c, c)) for c in df.columns])


def read_options(url: str, table: str, bounds: tuple[int, int] | None, num_partitions: int,
                 properties: dict | None = None) -> dict:
    """Reader options: a parallel read on ``id`` ranges when bounds are known, else one query."""
    opts = {"url": url, "dbtable": table, "fetchsize": "10000", **(properties or {})}
    if bounds is not None and bounds[0] is not None:
        opts.update({"partitionColumn": "id", "lowerBound": str(bounds[0]), "upperBound": str(bounds[1] + 1),
                     "numPartitions": str(num_partitions)})
    return opts


def import_table(spark: SparkSession, url: str, name: str, num_partitions: int = 64,
                 properties: dict | None = None, keyed: bool = True) -> DataFrame:
    """Read one stored table from the database, split on its id range when it has an id."""
    table = DATABASE_TABLES.get(name, name)
    bounds = None
    if keyed:
        probe = spark.read.format("jdbc").options(
            url=url, query=f"SELECT min(id) AS lo, max(id) AS hi FROM {table}", **(properties or {})).load().first()
        bounds = (probe[0], probe[1])
    df = spark.read.format("jdbc").options(**read_options(url, table, bounds, num_partitions, properties)).load()
    return from_database_columns(name, df)


def export_table(df: DataFrame, url: str, name: str, mode: str = "append", batch_size: int = 10000,
                 properties: dict | None = None) -> None:
    """Write one stored table to the database; each task inserts its partition in batches."""
    (to_database_columns(name, df).write.format("jdbc")
     .options(url=url, dbtable=DATABASE_TABLES.get(name, name), batchsize=str(batch_size), **(properties or {}))
     .mode(mode).save())


def export_tables(tables: dict[str, DataFrame], url: str, mode: str = "append", properties: dict | None = None) -> None:
    for name, df in tables.items():
        export_table(df, url, name, mode, properties=properties)


def import_tables(spark: SparkSession, url: str, names, properties: dict | None = None) -> dict[str, DataFrame]:
    unkeyed = {"follows", "tasks"}
    return {n: import_table(spark, url, n, properties=properties, keyed=n not in unkeyed) for n in names}

"""The gene and annotation catalog tables, and the diagnostics counts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.operators import dedup, genes
from helixnet.operators.ordering import global_positions
from helixnet.operators.paging import page_of_table, page_summary
from helixnet.plans.genes import _CTES, gene_inputs
from helixnet.session import glob_paths, new_output_dir
from helixnet.sources.tables import ANNOTATION_COLUMNS, GENE_COLUMNS, read_table

TABLE_COUNTS_SQL = _CTES + """
SELECT 'genes' AS "table", count(*) AS rows FROM gd
UNION ALL SELECT 'annotations', count(*) FROM ad
UNION ALL SELECT 'researchers', count(*) FROM researchers
UNION ALL SELECT 'posts', count(*) FROM posts"""
LOAD_CATALOG_SQL = _CTES + """
SELECT 'gene' AS "table", count(*) AS rows FROM gd
UNION ALL SELECT 'gene_annotation', count(*) FROM ad"""


def with_ids(rows: DataFrame, order: list[str], loaded_at) -> DataFrame:
    """Distinct rows numbered 1..N in ``order``, however the cluster partitions them, stamped with the load time."""
    t = F.lit(loaded_at).cast("timestamp")
    placed = global_positions(rows, order)
    return placed.select((F.col("pos") + 1).alias("id"), *rows.columns, t.alias("created_at"), t.alias("updated_at"))


def gene_catalog(raw_genes: DataFrame, loaded_at) -> DataFrame:
    return with_ids(genes.flag_genes(dedup.distinct_rows(raw_genes)), list(GENE_COLUMNS), loaded_at)


def annotation_catalog(raw_annotations: DataFrame, loaded_at) -> DataFrame:
    return with_ids(genes.suffix_annotations(dedup.distinct_rows(raw_annotations)), list(ANNOTATION_COLUMNS), loaded_at)


def catalog_tables(raw_genes: DataFrame, raw_annotations: DataFrame, loaded_at) -> tuple[DataFrame, DataFrame]:
    return gene_catalog(raw_genes, loaded_at), annotation_catalog(raw_annotations, loaded_at)


def load_catalog_into(spark: SparkSession, raw_genes: DataFrame, raw_annotations: DataFrame, catalog_dir: str,
                      loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load a new catalog version under ``catalog_dir``; return the rows loaded per table.

    Each load writes both tables into a new ``version=<number>-<id>`` folder, numbered after
    all earlier ones whatever its load time, and so replaces, never appends to, what readers see:
    ``current_catalog`` reads the newest complete version. Nothing is deleted.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    gene_table, annotation_table = catalog_tables(raw_genes, raw_annotations, loaded_at)
    earlier = [int(v.rsplit("version=", 1)[1].split("-")[0]) for v in glob_paths(spark, f"{catalog_dir}/version=*")]
    version = f"{catalog_dir}/version={max(earlier, default=0) + 1:010d}-{uuid.uuid4().hex}"
    gene_table.write.parquet(f"{version}/gene")
    annotation_table.write.parquet(f"{version}/gene_annotation")
    gene, annotation = spark.read.parquet(f"{version}/gene"), spark.read.parquet(f"{version}/gene_annotation")
    return (gene.agg(F.lit("gene").alias("table"), F.count(F.lit(1)).alias("rows"))
            .unionByName(annotation.agg(F.lit("gene_annotation").alias("table"), F.count(F.lit(1)).alias("rows"))))


def current_catalog(spark: SparkSession, catalog_dir: str) -> tuple[DataFrame, DataFrame]:
    """(gene, gene_annotation) of the newest version whose two tables both committed."""
    complete = {m.rsplit("/", 2)[0] for m in glob_paths(spark, f"{catalog_dir}/version=*/gene_annotation/_SUCCESS")}
    complete &= {m.rsplit("/", 2)[0] for m in glob_paths(spark, f"{catalog_dir}/version=*/gene/_SUCCESS")}
    newest = max(complete, key=lambda v: v.rsplit("version=", 1)[1])
    return spark.read.parquet(f"{newest}/gene"), spark.read.parquet(f"{newest}/gene_annotation")


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, a = gene_inputs(spark, tables_dir)
    return load_catalog_into(spark, g, a, new_output_dir(spark, "catalog"))


def gene_catalog_page(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 50,
                      loaded_at: dt.datetime | None = None) -> DataFrame:
    """One page of the gene catalog as the catalog browser lists it: newest first (load time,
    then id, descending), with paging totals."""
    g, _ = gene_inputs(spark, tables_dir)
    table = gene_catalog(g, loaded_at or dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc))
    rows = page_of_table(table, [F.col("created_at").desc(), F.col("id").desc()], page, size)
    return page_summary(rows, table.count(), page, size).select(
        F.col("rank").cast("int"), "id", *GENE_COLUMNS, "hgnc_id_exists", "total_items", "total_pages", "has_next",
        "has_prev")


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, a = gene_inputs(spark, tables_dir)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))
    return (count(dedup.distinct_rows(g), "genes").unionByName(count(dedup.distinct_rows(a), "annotations"))
            .unionByName(count(read_table(spark, tables_dir, "researchers"), "researchers"))
            .unionByName(count(read_table(spark, tables_dir, "posts"), "posts")))


def annotation_catalog_page(spark: SparkSession, tables_dir: str, page: int | None = None, size: int = 50) -> DataFrame:
    """The annotation catalog in pages, with paging totals. All rows of a load are equally new, so their columns order them."""
    _, a = gene_inputs(spark, tables_dir)
    placed = global_positions(dedup.distinct_rows(a).select(*ANNOTATION_COLUMNS), list(ANNOTATION_COLUMNS))
    total, rank = placed.count(), F.col("pos") + 1
    paged = placed.select(rank.alias("rank"), F.ceil(rank / size).alias("page"), *ANNOTATION_COLUMNS, F.lit(total).cast("bigint").alias("total_items"),
                          F.lit(-(-total // size)).cast("bigint").alias("total_pages"))
    return paged if page is None else paged.filter(F.col("page") == max(page, 1))

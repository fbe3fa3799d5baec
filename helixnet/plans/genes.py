"""The gene ETL: clean, deduplicate, join, split and report; plus its audits and checks.

Query functions take ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet dataset
per table (``gene_records``, ``annotation_records``, ...). The ``*_SQL`` constants state the
same results in plain SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.functions.missing import NA_TOKENS
from helixnet.operators import dedup, genes
from helixnet.session import cut_lineage, new_output_dir
from helixnet.sources.delimited import read_delimited, write_csv_report
from helixnet.sources.tables import ANNOTATION_COLUMNS, GENE_COLUMNS, read_table

# ---------------------------------------------------------------- equivalent SQL

_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _clean(col: str) -> str:
    return f"CASE WHEN {col} IN ({_NA_LIST}) THEN NULL ELSE {col} END AS {col}"


_GENES_CLEAN = "SELECT " + ", ".join(_clean(c) for c in GENE_COLUMNS) + " FROM gene_records"
_ANNOTATIONS_CLEAN = "SELECT " + ", ".join(_clean(c) for c in ANNOTATION_COLUMNS) + " FROM annotation_records"
_CTES = f"""
WITH g AS ({_GENES_CLEAN}),
     a AS ({_ANNOTATIONS_CLEAN}),
     gd AS (SELECT DISTINCT * FROM g),
     ad AS (SELECT DISTINCT * FROM a),
     joined AS (
       SELECT gd.gene_stable_id, gd.gene_type, gd.gene_name, gd.hgnc_name, gd.hgnc_id,
              gd.hgnc_id IS NOT NULL AS hgnc_id_exists,
              ad.panther_id, ad.tigrfam_id, ad.wikigene_name, ad.gene_description,
              CASE WHEN ad.panther_id IS NULL THEN NULL
                   ELSE string_split(ad.panther_id, ':')[-1] END AS pid_suffix
       FROM gd JOIN ad ON gd.gene_stable_id = ad.gene_stable_id
                      AND gd.hgnc_id IS NOT DISTINCT FROM ad.hgnc_id)
"""

JOINED_GENE_ANNOTATIONS_SQL = _CTES + "SELECT * FROM joined"
FINAL_GENE_ANNOTATIONS_SQL = _CTES + (
    "SELECT * FROM joined WHERE tigrfam_id IS NOT NULL AND tigrfam_id NOT IN ('TIGR00658', 'TIGR00936')")
EXCLUDED_GENE_ANNOTATIONS_SQL = _CTES + (
    "SELECT * FROM joined WHERE tigrfam_id IS NULL OR tigrfam_id IN ('TIGR00658', 'TIGR00936')")
EXCLUDED_REASON_COUNTS_SQL = _CTES + """
SELECT CASE WHEN tigrfam_id IS NULL THEN 'missing' ELSE tigrfam_id END AS reason, count(*) AS rows
FROM joined WHERE tigrfam_id IS NULL OR tigrfam_id IN ('TIGR00658', 'TIGR00936') GROUP BY 1"""
GENE_TYPE_COUNTS_SQL = _CTES + """
SELECT gene_type, count(*) AS count FROM gd WHERE gene_type IS NOT NULL GROUP BY gene_type"""
GENE_RECORD_AUDIT_SQL = _CTES + """
SELECT 'genes' AS input, (SELECT count(*) FROM g) - (SELECT count(*) FROM gd) AS duplicate_rows,
       (SELECT count(*) FROM gd) AS unique_rows
UNION ALL
SELECT 'annotations', (SELECT count(*) FROM a) - (SELECT count(*) FROM ad), (SELECT count(*) FROM ad)
UNION ALL
SELECT 'final', NULL, (SELECT count(*) FROM joined
                       WHERE tigrfam_id IS NOT NULL AND tigrfam_id NOT IN ('TIGR00658', 'TIGR00936'))"""
DUPLICATE_GENE_ROWS_SQL = _CTES + """
SELECT gene_stable_id, gene_type, gene_name, hgnc_name, hgnc_id
FROM (SELECT *, row_number() OVER (PARTITION BY gene_stable_id, gene_type, gene_name, hgnc_name, hgnc_id) AS n
      FROM g) WHERE n > 1"""
DUPLICATE_ANNOTATION_ROWS_SQL = _CTES + """
SELECT gene_stable_id, hgnc_id, panther_id, tigrfam_id, wikigene_name, gene_description
FROM (SELECT *, row_number() OVER (PARTITION BY gene_stable_id, hgnc_id, panther_id, tigrfam_id,
                                                wikigene_name, gene_description) AS n
      FROM a) WHERE n > 1"""
UNMATCHED_ANNOTATIONS_SQL = _CTES + """
SELECT * FROM ad WHERE NOT EXISTS (
  SELECT 1 FROM gd WHERE gd.gene_stable_id = ad.gene_stable_id AND gd.hgnc_id IS NOT DISTINCT FROM ad.hgnc_id)"""
CONFLICTING_GENE_ROWS_SQL = _CTES + """
SELECT gene_stable_id, count(*) AS distinct_rows, count(DISTINCT hgnc_id) AS hgnc_ids,
       bool_or(hgnc_id IS NULL) AS has_missing_hgnc
FROM gd GROUP BY gene_stable_id HAVING count(*) >= 2"""
ANNOTATION_COUNTS_PER_GENE_SQL = _CTES + """
SELECT gene_stable_id, count(*) AS rows, count(DISTINCT panther_id) AS families,
       count(DISTINCT tigrfam_id) AS tigrfams
FROM ad GROUP BY gene_stable_id"""
VALIDATE_GENE_RECORDS_SQL = _CTES + r"""
SELECT gene_stable_id, gene_type, gene_name, hgnc_name, hgnc_id, reasons = '' AS valid, reasons FROM (
  SELECT gene_stable_id, gene_type, gene_name, hgnc_name, hgnc_id,
         concat_ws(',', CASE WHEN gene_stable_id IS NULL OR regexp_matches(gene_stable_id, '^\s*$')
                             THEN 'missing_gene_stable_id' END,
                   CASE WHEN length(gene_stable_id) > 50 THEN 'too_long:gene_stable_id' END,
                   CASE WHEN length(gene_type) > 50 THEN 'too_long:gene_type' END,
                   CASE WHEN length(gene_name) > 100 THEN 'too_long:gene_name' END,
                   CASE WHEN length(hgnc_name) > 100 THEN 'too_long:hgnc_name' END,
                   CASE WHEN length(hgnc_id) > 50 THEN 'too_long:hgnc_id' END) AS reasons
  FROM g)"""
CATALOG_TABLE_COUNTS_SQL = _CTES + """
SELECT 'gene' AS "table", count(*) AS rows FROM gd
UNION ALL SELECT 'gene_annotation', count(*) FROM ad"""

# ---------------------------------------------------------------- inputs


def gene_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned (not yet deduplicated) gene and annotation rows from the stored tables."""
    return (genes.clean_genes(read_table(spark, tables_dir, "gene_records")),
            genes.clean_annotations(read_table(spark, tables_dir, "annotation_records")))


def gene_file_inputs(spark: SparkSession, genes_csv: str, annotations_tsv: str,
                     multiline: bool = True) -> tuple[DataFrame, DataFrame]:
    """Cleaned gene rows from a comma-separated file and annotation rows from a tab-separated one."""
    return (read_delimited(spark, genes_csv, GENE_COLUMNS, ",", multiline),
            read_delimited(spark, annotations_tsv, ANNOTATION_COLUMNS, "\t", multiline))


def _distinct_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    g, a = gene_inputs(spark, tables_dir)
    return dedup.distinct_rows(g), dedup.distinct_rows(a)


# ---------------------------------------------------------------- the ETL job


def run_gene_etl(spark: SparkSession, raw_genes: DataFrame, raw_annotations: DataFrame, output_dir: str) -> dict:
    """Run the gene ETL over cleaned inputs and write its reports under ``output_dir``.

    Stage 1 writes each input's distinct rows with their copy counts (one shuffle per input,
    map-side combined); stage 2 joins the staged inputs once and stages the joined rows;
    every report then reads staged data, so no stage is computed twice and a lost executor
    only re-runs tasks of the current stage.

    Reports (CSV with a header): ``gene_type_count``, ``excluded_tigrfam_ids``,
    ``final_results``; plus the ``audit`` table of duplicate, unique and final counts.
    Returns a dict of DataFrames over the written data.
    """
    stage = f"{output_dir}/_staging"
    dedup.row_copies(raw_genes).write.parquet(f"{stage}/genes")
    dedup.row_copies(raw_annotations).write.parquet(f"{stage}/annotations")
    gene_copies = spark.read.parquet(f"{stage}/genes")
    annotation_copies = spark.read.parquet(f"{stage}/annotations")
    distinct_genes = gene_copies.drop(dedup.COPIES)
    distinct_annotations = annotation_copies.drop(dedup.COPIES)

    genes.join_genes_annotations(distinct_genes, distinct_annotations).write.parquet(f"{stage}/joined")
    joined = spark.read.parquet(f"{stage}/joined")

    results = f"{output_dir}/results"
    write_csv_report(genes.gene_type_counts(distinct_genes).orderBy(F.desc("count"), "gene_type"),
                     f"{results}/gene_type_count")
    write_csv_report(genes.excluded_rows(joined), f"{results}/excluded_tigrfam_ids")
    final = genes.final_rows(joined)
    write_csv_report(final, f"{results}/final_results")

    genes.etl_audit(gene_copies, annotation_copies, final).coalesce(1).write.parquet(f"{output_dir}/audit")
    return {
        "final": final,
        "excluded": genes.excluded_rows(joined),
        "joined": joined,
        "audit": spark.read.parquet(f"{output_dir}/audit"),
        "output_dir": output_dir,
    }


def annotate_gene_files(spark: SparkSession, genes_csv: str, annotations_tsv: str, output_dir: str,
                        multiline: bool = True) -> dict:
    """The command-line ETL: files in, three reports out."""
    g, a = gene_file_inputs(spark, genes_csv, annotations_tsv, multiline)
    return run_gene_etl(spark, g, a, output_dir)


# ---------------------------------------------------------------- named queries


def annotate_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ETL over the stored gene tables into a fresh output folder; return the final rows."""
    g, a = gene_inputs(spark, tables_dir)
    return run_gene_etl(spark, g, a, new_output_dir(spark, "annotate_genes"))["final"]


def gene_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate and unique row counts per input, and the number of final rows."""
    g, a = gene_inputs(spark, tables_dir)
    gc, ac = dedup.row_copies(g), dedup.row_copies(a)
    final = genes.final_rows(genes.join_genes_annotations(gc.drop(dedup.COPIES), ac.drop(dedup.COPIES)))
    return genes.etl_audit(gc, ac, final)


def duplicate_gene_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, _ = gene_inputs(spark, tables_dir)
    return dedup.surplus_copies(dedup.row_copies(g))


def duplicate_annotation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a = gene_inputs(spark, tables_dir)
    return dedup.surplus_copies(dedup.row_copies(a))


def gene_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, _ = _distinct_inputs(spark, tables_dir)
    return genes.gene_type_counts(g)


def join_genes_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, a = _distinct_inputs(spark, tables_dir)
    return genes.join_genes_annotations(g, a)


def excluded_gene_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genes.excluded_rows(join_genes_annotations(spark, tables_dir))


def final_gene_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final report rows without writing anything."""
    return genes.final_rows(join_genes_annotations(spark, tables_dir))


def unmatched_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct annotation rows without a gene; rows that have one leave in the join, before the others are made distinct."""
    g, _ = _distinct_inputs(spark, tables_dir)
    _, a = gene_inputs(spark, tables_dir)
    # Cut, so that no task holds the sorted rows of the join and its distinct rows at once.
    return dedup.distinct_rows(cut_lineage(genes.unmatched_annotations(g, a)))


def excluded_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genes.excluded_reason_counts(join_genes_annotations(spark, tables_dir))


def conflicting_gene_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, _ = _distinct_inputs(spark, tables_dir)
    return genes.conflicting_gene_rows(g)


def annotation_counts_per_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, a = _distinct_inputs(spark, tables_dir)
    return genes.annotation_counts_per_gene(a)


def validate_gene_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gene row with its verdict, written with valid and rejected rows in separate folders."""
    g, _ = gene_inputs(spark, tables_dir)
    out = quarantine_gene_records(spark, g, new_output_dir(spark, "checked_genes"))
    return out["valid"].unionByName(out["rejected"])


def quarantine_gene_records(spark: SparkSession, raw_genes: DataFrame, output_dir: str) -> dict:
    """Write checked gene rows split by verdict (valid=true / valid=false folders)."""
    checked = genes.validate_gene_records(raw_genes)
    checked.write.partitionBy("valid").parquet(f"{output_dir}/checked")
    stored = spark.read.schema(checked.schema).parquet(f"{output_dir}/checked").select(*checked.columns)
    return {"valid": stored.filter("valid"), "rejected": stored.filter("NOT valid")}

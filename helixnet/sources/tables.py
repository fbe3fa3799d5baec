"""The stored tables, one Parquet dataset each under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GENE_COLUMNS = ("gene_stable_id", "gene_type", "gene_name", "hgnc_name", "hgnc_id")
ANNOTATION_COLUMNS = ("gene_stable_id", "hgnc_id", "panther_id", "tigrfam_id", "wikigene_name", "gene_description")
# The final report: gene columns, the flag, the non-key annotation columns and the suffix.
REPORT_COLUMNS = GENE_COLUMNS + ("hgnc_id_exists", "panther_id", "tigrfam_id", "wikigene_name",
                                 "gene_description", "pid_suffix")
# The ten text columns a stored run result keeps (the report without the flag).
RESULT_COLUMNS = GENE_COLUMNS + ("panther_id", "tigrfam_id", "wikigene_name", "gene_description", "pid_suffix")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))

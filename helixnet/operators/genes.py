"""Gene and annotation cleaning, the null-safe gene join and the exclusion split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixnet.functions.genes import exclusion_reason, hgnc_id_exists, is_excluded, panther_suffix
from helixnet.functions.missing import normalize_missing
from helixnet.functions.rules import is_blank, reasons, too_long, with_verdict
from helixnet.operators import dedup
from helixnet.sources.tables import ANNOTATION_COLUMNS, GENE_COLUMNS

# Declared sizes of the catalog's gene columns, in characters.
GENE_COLUMN_SIZES = {"gene_stable_id": 50, "gene_type": 50, "gene_name": 100, "hgnc_name": 100, "hgnc_id": 50}
JOIN_KEYS = ("gene_stable_id", "hgnc_id")


def clean_genes(raw: DataFrame) -> DataFrame:
    """The five gene columns, selected by name, as text with missing values NULL."""
    return normalize_missing(raw, GENE_COLUMNS)


def clean_annotations(raw: DataFrame) -> DataFrame:
    """The six annotation columns, selected by name, as text with missing values NULL."""
    return normalize_missing(raw, ANNOTATION_COLUMNS)


def flag_genes(genes: DataFrame) -> DataFrame:
    return genes.withColumn("hgnc_id_exists", hgnc_id_exists(F.col("hgnc_id")))


def suffix_annotations(annotations: DataFrame) -> DataFrame:
    return annotations.withColumn("pid_suffix", panther_suffix(F.col("panther_id")))


def key_match(left: DataFrame, right: DataFrame):
    """Equal stable id, and equal-or-both-NULL hgnc id.

    Catalyst plans this as an ordinary equi-join (hash or sort-merge) on the stable id plus a
    null-aware hgnc key, so it partitions like any other join; AQE splits a hot gene's partition.
    """
    return (left["gene_stable_id"] == right["gene_stable_id"]) & left["hgnc_id"].eqNullSafe(right["hgnc_id"])


def join_genes_annotations(genes: DataFrame, annotations: DataFrame) -> DataFrame:
    """Every gene and annotation pair sharing both keys, as the report columns.

    ``genes`` and ``annotations`` are distinct cleaned rows; the flag and the suffix are
    derived here.
    """
    g = flag_genes(genes).alias("g")
    a = suffix_annotations(annotations).alias("a")
    out = [F.col(f"g.{c}") for c in GENE_COLUMNS + ("hgnc_id_exists",)]
    out += [F.col(f"a.{c}") for c in ("panther_id", "tigrfam_id", "wikigene_name", "gene_description", "pid_suffix")]
    return g.join(a, key_match(g, a), "inner").select(*out)


def excluded_rows(joined: DataFrame) -> DataFrame:
    return joined.filter(is_excluded(F.col("tigrfam_id")))


def final_rows(joined: DataFrame) -> DataFrame:
    """The exact complement of ``excluded_rows``."""
    return joined.filter(~is_excluded(F.col("tigrfam_id")))


def excluded_reason_counts(joined: DataFrame) -> DataFrame:
    return (joined.filter(is_excluded(F.col("tigrfam_id")))
            .groupBy(exclusion_reason(F.col("tigrfam_id")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows")))


def gene_type_counts(distinct_genes: DataFrame) -> DataFrame:
    """Distinct gene rows per non-NULL type, compared byte for byte, largest count first."""
    return (distinct_genes.filter(F.col("gene_type").isNotNull())
            .groupBy("gene_type").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "gene_type"))


def unmatched_annotations(distinct_genes: DataFrame, annotations: DataFrame) -> DataFrame:
    """Annotation rows with no gene row on both keys (a null-safe anti join), repeated ones as often as they come."""
    keys = distinct_genes.select(*JOIN_KEYS).dropDuplicates().alias("k")
    a = annotations.alias("a")
    return a.join(keys, key_match(a, keys), "left_anti").select(*[F.col(f"a.{c}") for c in ANNOTATION_COLUMNS])


def conflicting_gene_rows(distinct_genes: DataFrame) -> DataFrame:
    """Stable ids carrying two or more distinct gene rows."""
    return (distinct_genes.groupBy("gene_stable_id")
            .agg(F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("hgnc_id").alias("hgnc_ids"),
                 F.bool_or(F.col("hgnc_id").isNull()).alias("has_missing_hgnc"))
            .filter(F.col("distinct_rows") >= 2))


def annotation_counts_per_gene(distinct_annotations: DataFrame) -> DataFrame:
    return (distinct_annotations.groupBy("gene_stable_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("panther_id").alias("families"),
                 F.count_distinct("tigrfam_id").alias("tigrfams")))


def validate_gene_records(genes: DataFrame) -> DataFrame:
    """Every cleaned gene row with ``valid`` and its ordered rejection ``reasons``."""
    checks = [(is_blank(F.col("gene_stable_id")), "missing_gene_stable_id")]
    checks += [(too_long(F.col(c), n), f"too_long:{c}") for c, n in GENE_COLUMN_SIZES.items()]
    found = reasons(*checks)
    valid, joined = with_verdict(found)
    return genes.select(*GENE_COLUMNS, valid.alias("valid"), joined.alias("reasons"))


def etl_audit(gene_copies: DataFrame, annotation_copies: DataFrame, final: DataFrame) -> DataFrame:
    """Three rows: duplicate and unique counts per input (from ``row_copies``) and the final row count."""
    final_count = final.agg(F.lit("final").alias("input"), F.lit(None).cast("bigint").alias("duplicate_rows"),
                            F.count(F.lit(1)).alias("unique_rows"))
    return (dedup.copy_audit(gene_copies, "genes").unionByName(dedup.copy_audit(annotation_copies, "annotations"))
            .unionByName(final_count))

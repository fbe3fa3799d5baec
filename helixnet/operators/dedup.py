"""Whole-row deduplication and its audit.

One ``groupBy`` over all columns (with map-side partial aggregation, so a row repeated
millions of times collapses before the shuffle) serves the distinct rows, the surplus
copies and the audit counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "copies"


def row_copies(df: DataFrame) -> DataFrame:
    """One row per distinct whole row (NULL equals NULL) with its number of ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct whole rows, NULL equal to NULL."""
    return df.dropDuplicates()


def surplus_copies(counted: DataFrame) -> DataFrame:
    """From ``row_copies`` output: every copy after the first, so n copies give n - 1 rows."""
    cols = [c for c in counted.columns if c != COPIES]
    return (counted.filter(F.col(COPIES) > 1)
            .select(*cols, F.explode(F.sequence(F.lit(2), F.col(COPIES))).alias("_copy"))
            .drop("_copy"))


def copy_audit(counted: DataFrame, label: str) -> DataFrame:
    """One row: ``input`` label, duplicate_rows (all minus distinct) and unique_rows (distinct)."""
    return counted.agg(
        F.lit(label).alias("input"),
        F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).cast("bigint").alias("unique_rows"),
    )

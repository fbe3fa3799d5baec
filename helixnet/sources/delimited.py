"""Delimited gene files: header-named text columns in, header-named CSV reports out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.functions.missing import normalize_missing


def read_delimited(spark: SparkSession, path: str, columns, sep: str = ",", multiline: bool = True) -> DataFrame:
    """Read a delimited file with a header, every column as text, selected by header name.

    Missing-value tokens (see ``NA_TOKENS``) become NULL; other text is kept byte for byte.
    A missing path raises. Quoted fields may hold line breaks, so each file is read in one task;
    set ``multiline`` to False only for files known to hold none, which are then split.
    """
    df = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
          .option("inferSchema", False).option("multiLine", multiline)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("mode", "PERMISSIVE")
          .csv(path))
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return normalize_missing(df, columns)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header: NULL and '' both as empty fields, booleans as True/False."""
    out = df.select(*[
        F.initcap(F.col(f.name).cast("string")).alias(f.name) if f.dataType.typeName() == "boolean" else F.col(f.name)
        for f in df.schema.fields
    ])
    (out.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))

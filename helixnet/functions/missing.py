"""Missing-value rules of delimited gene files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The strings a delimited-file reader treats as missing (exact match: case and spaces count).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def missing_to_null(c: Column) -> Column:
    """NULL when ``c`` is NULL or one of ``NA_TOKENS``; otherwise the text unchanged."""
    return F.when(~c.isin(*NA_TOKENS), c)


def missing_to_empty(c: Column) -> Column:
    """'' when ``c`` is NULL or one of ``NA_TOKENS``; otherwise the text unchanged."""
    return F.coalesce(missing_to_null(c), F.lit(""))


def normalize_missing(df: DataFrame, columns) -> DataFrame:
    """Project ``columns`` as text with missing values made NULL."""
    return df.select(*[missing_to_null(F.col(c).cast("string")).alias(c) for c in columns])

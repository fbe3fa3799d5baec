"""Text analysis shared by the search index, term statistics and language detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """The terms of ``text`` after Unicode lower-casing, repeats kept, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)

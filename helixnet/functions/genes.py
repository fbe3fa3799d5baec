"""Derived gene and annotation columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# TIGRFAM families the final report leaves out.
TIGRFAM_BLOCKLIST = ("TIGR00658", "TIGR00936")


def hgnc_id_exists(hgnc_id: Column) -> Column:
    return hgnc_id.isNotNull()


def panther_suffix(panther_id: Column) -> Column:
    """Text after the last ':'; the whole value without one; '' after a trailing ':'; NULL stays NULL."""
    return F.substring_index(panther_id, ":", -1)


def is_excluded(tigrfam_id: Column) -> Column:
    """True when the TIGRFAM id is missing or blocklisted (never NULL)."""
    return tigrfam_id.isNull() | tigrfam_id.isin(*TIGRFAM_BLOCKLIST)


def exclusion_reason(tigrfam_id: Column) -> Column:
    return F.when(tigrfam_id.isNull(), F.lit("missing")).when(tigrfam_id.isin(*TIGRFAM_BLOCKLIST), tigrfam_id)

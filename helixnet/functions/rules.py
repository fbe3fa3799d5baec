"""Record rules: each check gives a reason string or NULL; a record's reasons are joined in order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a Python-style strip sees it: Unicode white space plus the ASCII separators.
_BLANK = r"(?U)^[\s\p{Z}\x{1C}-\x{1F}\x{85}]*$"
_SPACE = r"(?U)[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def is_blank(c: Column) -> Column:
    """True when ``c`` is NULL or empty after trimming white space."""
    return c.isNull() | c.rlike(_BLANK)


def too_long(c: Column, limit: int) -> Column:
    """Longer than ``limit`` Unicode code points."""
    return F.coalesce(F.length(c) > limit, F.lit(False))


def bad_email(email: Column) -> Column:
    """Not exactly one '@', nothing before it, no '.' after it, or any white space."""
    at_count = F.size(F.split(email, "@", -1)) - 1
    local = F.substring_index(email, "@", 1)
    domain = F.substring_index(email, "@", -1)
    return F.coalesce(
        (at_count != 1) | (F.length(local) == 0) | ~domain.contains(".") | email.rlike(_SPACE),
        F.lit(False),
    )


def reasons(*checks: tuple[Column, str]) -> Column:
    """Array of the reasons whose condition holds, in the order given."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks]))


def with_verdict(reason_list: Column) -> tuple[Column, Column]:
    """(valid, reasons joined by ',')."""
    return (F.size(reason_list) == 0), F.array_join(reason_list, ",")

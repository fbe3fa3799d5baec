"""Researcher identity helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Avatar image service address and the query string that asks for an identicon of a size.
AVATAR_BASE = "https://www.gravatar.com/avatar/"
AVATAR_QUERY = "?d=identicon&s={size}"


def avatar_url(email: Column, size: int = 128) -> Column:
    """Base address, hex MD5 of the lower-cased (untrimmed) email's UTF-8 bytes, identicon query."""
    return F.concat(F.lit(AVATAR_BASE), F.md5(F.lower(email)), F.lit(AVATAR_QUERY.format(size=size)))

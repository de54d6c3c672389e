"""Deterministic transaction id used to deduplicate redelivered payments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A payment's natural key fields, in hashing order, and their separator.
ID_FIELDS = ("step", "type", "amount", "nameorig", "namedest")
ID_SEPARATOR = "||"


def transaction_id() -> Column:
    """Return the hex SHA-256 of the natural key. Nulls and their separators are skipped, so the id is never null."""
    return F.sha2(F.concat_ws(ID_SEPARATOR, *ID_FIELDS), 256)

"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _part(col: Column | str) -> Column:
    text = F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex SHA-256 of the parts, each written as ``<length>:<text>``.

    NULL is written as ``-``. The length prefix keeps ('ab', 'c') and
    ('a', 'bc') apart, and the NULL marker keeps ('a', NULL) and (NULL, 'a')
    apart, which a plain concatenation or an xxhash of the columns would not.
    Dates are hashed as ``yyyy-MM-dd`` text.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    return F.sha2(F.concat(*[_part(c) for c in cols]), 256)

"""Two-valued flags and banding."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(cond: Column) -> Column:
    """A condition as true/false, with NULL counted as false."""
    return F.coalesce(cond, F.lit(False))


def all_true(*conds: Column) -> Column:
    return reduce(lambda a, b: a & b, [flag(c) for c in conds])


def band(value: Column, ranges: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    """The label of the first matching condition; no match (and NULL) takes ``otherwise``."""
    expr = None
    for cond, label in ranges:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))

"""Keep one row per key.

``row_number() == 1`` next to its window lets Spark plan a partial
``WindowGroupLimit`` before the hash exchange, so every map task forwards at
most one row per key: a key repeated in a third of all rows still sends one
row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key under ``order``; NULL keys form one group.

    ``order`` should end in a total tie-break (the remaining columns), so the
    winner does not depend on how the input happens to be split.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def tie_break(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-first order over every column not in ``exclude``, in table order."""
    skip = set(exclude)
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in skip]


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str) -> DataFrame:
    """The row with the latest ``newest`` per key (NULL last), then the tie-break."""
    order = [F.col(newest).desc_nulls_last(), *tie_break(df, [*keys, newest])]
    return first_per_key(df, keys, order)


def any_per_key(df: DataFrame, keys: Sequence[str], after: Sequence[str] = ()) -> DataFrame:
    """One row per key, chosen by the tie-break over the other columns, then ``after``."""
    order = [*tie_break(df, [*keys, *after]), *[F.col(c).asc_nulls_first() for c in after]]
    return first_per_key(df, keys, order)

"""Defaults and named validation rules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import flag


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL per column; empty strings and other values stay."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults
                       else F.col(c) for c in df.columns])


def with_flags(df: DataFrame, rules: Mapping[str, Column], passes: str = "passes_all") -> DataFrame:
    """Add one two-valued flag per named rule, and ``passes`` for whether all hold."""
    flagged = df.withColumns({name: flag(cond) for name, cond in rules.items()})
    return flagged.withColumn(passes, reduce(lambda a, b: a & b, [F.col(n) for n in rules]))


def validate(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Add one two-valued flag per named rule; return (rows passing all, rows failing any).

    The two parts together are exactly the input rows.
    """
    flagged = with_flags(df, rules, "__passes")
    return flagged.filter("__passes").drop("__passes"), flagged.filter("not __passes").drop("__passes")

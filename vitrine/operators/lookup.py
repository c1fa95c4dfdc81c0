"""Dimension lookups that keep the fact's row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_version(fact: DataFrame, dim: DataFrame, key: str, at: Column,
                   take: Sequence[str], skip: Column | None = None) -> DataFrame:
    """Attach ``take`` from the version of ``key`` whose [from, to) range holds ``at``.

    An equi-join on the business key with the date range as a residual
    condition; ranges of one key never overlap, so each fact row matches at
    most one version. Rows where ``skip`` holds (for example the guest
    account 0, a fifth of all events) bypass the join, so the shuffle is not
    dominated by one sentinel key; adaptive execution splits any remaining
    hot key of the sort-merge join.
    """
    dim_side = dim.select(F.col(key).alias("__k"), F.col("effective_from").alias("__from"),
                          F.col("effective_to").alias("__to"), *take)
    staged = fact.withColumn("__at", at)
    if skip is not None:
        bypass = staged.filter(F.coalesce(skip, F.lit(False)))
        staged = staged.filter(~F.coalesce(skip, F.lit(False)))
    cond = ((staged[key] == dim_side["__k"]) & (staged["__at"] >= dim_side["__from"])
            & (dim_side["__to"].isNull() | (staged["__at"] < dim_side["__to"])))
    joined = staged.join(dim_side, cond, "left").drop("__k", "__from", "__to", "__at")
    if skip is None:
        return joined
    empty = bypass.drop("__at").select("*", *[F.lit(None).cast(dim.schema[c].dataType).alias(c)
                                               for c in take])
    return joined.unionByName(empty)


def lookup_key(fact: DataFrame, dim: DataFrame, on: Sequence[str], take: Sequence[str]) -> DataFrame:
    """Attach ``take`` from a dimension with one row per ``on`` value, NULL-safely."""
    dim_side = dim.select(*[F.col(c).alias(f"__d_{c}") for c in on], *take)
    cond = None
    for c in on:
        part = fact[c].eqNullSafe(dim_side[f"__d_{c}"])
        cond = part if cond is None else cond & part
    return fact.join(dim_side, cond, "left").drop(*[f"__d_{c}" for c in on])

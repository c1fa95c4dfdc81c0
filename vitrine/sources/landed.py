"""Landed tables stored as Parquet under one root folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def snapshot_days(df: DataFrame, col: str = "ingestion_date") -> list[dt.date]:
    """The distinct snapshot days, oldest first.

    Only the distinct values reach the driver (one per landing day), so the
    snapshot filters below become literal predicates that prune files.
    """
    return [r[0] for r in df.select(col).distinct().orderBy(col).collect() if r[0] is not None]


def latest_snapshot(df: DataFrame, col: str = "ingestion_date",
                    on_or_before: dt.date | None = None) -> DataFrame:
    """Rows of the newest snapshot day, optionally no later than ``on_or_before``."""
    scoped = df if on_or_before is None else df.filter(F.col(col) <= F.lit(on_or_before))
    newest = scoped.agg(F.max(col)).first()[0]
    if newest is None:
        raise ValueError(f"no snapshot on or before {on_or_before}")
    return df.filter(F.col(col) == F.lit(newest))


def snapshot(df: DataFrame, day: dt.date | str, col: str = "ingestion_date") -> DataFrame:
    """Rows of one snapshot day (no existence check)."""
    return df.filter(F.col(col) == F.lit(day).cast("date"))

"""Exports and date-partitioned writes that never delete earlier output.

Every write commits a new version folder. Readers take the newest committed
version of a whole export, or, for date partitions, the newest version that
holds each date, so rewriting a set of dates replaces exactly those dates. A
version of added rows leaves the earlier ones of its dates in force.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.files import exists, list_dirs
from vitrine.sources.tables import SUCCESS, VERSION_PREFIX, TableStore, new_version_name

ADDED = "added"


def export_parquet(df: DataFrame, folder: str, compression: str = "snappy") -> str:
    """Write ``df`` as compressed Parquet under ``folder``; returns the new version folder."""
    target = f"{folder.rstrip('/')}/{new_version_name()}"
    df.write.mode("errorifexists").option("compression", compression).parquet(target)
    return target


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The newest committed export in ``folder``."""
    parent, _, name = folder.rstrip("/").rpartition("/")
    return TableStore(spark, parent).read(name)


def write_partitioned(df: DataFrame, folder: str, date_col: str, cluster_cols: Sequence[str],
                      order_cols: Sequence[str] = (), finish: Callable[[DataFrame], DataFrame] = lambda df: df) -> str:
    """Write one sub-folder per ``date_col`` value with rows of a cluster stored together.

    Rows are range-partitioned on (date, cluster, order) and sorted within
    each task, so one date is spread over a few contiguous files and a hot
    cluster value is split across tasks instead of landing in one. ``finish``
    may compute columns of the rows where they are written. Returns the new version folder.
    """
    keys = [date_col, *cluster_cols, *order_cols]
    return _write_version(finish(df.repartitionByRange(*[F.col(c) for c in keys]).sortWithinPartitions(*keys)),
                          folder, date_col)


def add_partitioned(df: DataFrame, folder: str, date_col: str, order_cols: Sequence[str]) -> str:
    """Let ``df`` join the rows that its dates have already; returns the new version folder.

    No row moves to another task: each task writes a file for every date it has.
    """
    return _write_version(df.sortWithinPartitions(date_col, *order_cols), folder, date_col, ADDED)


def _write_version(df: DataFrame, folder: str, date_col: str, tag: str = "") -> str:
    target = f"{folder.rstrip('/')}/{new_version_name(tag)}"
    df.write.mode("errorifexists").option("compression", "zstd").partitionBy(date_col).parquet(target)
    return target


def _versions_by_date(spark: SparkSession, folder: str, date_col: str) -> dict[str, list[str]]:
    """Each stored date mapped to the newest committed version holding it, and what was added since."""
    current: dict[str, list[str]] = {}
    for version in list_dirs(spark, folder):
        if not version.startswith(VERSION_PREFIX) or not exists(
                spark, f"{folder}/{version}/{SUCCESS}"):
            continue
        for part in list_dirs(spark, f"{folder}/{version}"):
            if part.startswith(f"{date_col}="):
                day = part.split("=", 1)[1]
                current[day] = [*(current.get(day, []) if f"-{ADDED}-" in version else []), version]
    return current


def read_partitioned(spark: SparkSession, folder: str, date_col: str,
                     dates: Sequence[dt.date] | None = None) -> DataFrame:
    """The current rows of every stored date (or only ``dates``): its newest version and what was added to it."""
    folder = folder.rstrip("/")
    current = _versions_by_date(spark, folder, date_col)
    if dates is not None:
        wanted = {d.isoformat() for d in dates}
        current = {d: v for d, v in current.items() if d in wanted}
    if not current:
        raise FileNotFoundError(f"no committed partitions in {folder}")
    by_version: dict[str, list[str]] = {}
    for day, versions in sorted(current.items()):
        for version in versions:
            by_version.setdefault(version, []).append(f"{folder}/{version}/{date_col}={day}")
    parts = [spark.read.option("basePath", f"{folder}/{version}").parquet(*paths)
             for version, paths in sorted(by_version.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Tables replaced atomically by writing versions.

A table is a folder of version folders. A write goes to a new version and
only becomes visible once Spark's job commit has written its ``_SUCCESS``
marker, so a failed write leaves the previous version readable; readers
always take the newest committed version. Nothing is deleted: old versions
stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.files import exists, list_dirs

VERSION_PREFIX = "v="
SUCCESS = "_SUCCESS"


def _committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    return [name for name in list_dirs(spark, table_path)
            if name.startswith(VERSION_PREFIX) and exists(spark, f"{table_path}/{name}/{SUCCESS}")]


def new_version_name(tag: str = "") -> str:
    """Sortable version name: commit time in ms, an optional tag, a random suffix."""
    stamp = f"{int(time.time() * 1000):015d}"
    return f"{VERSION_PREFIX}{stamp}-{tag + '-' if tag else ''}{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        return _committed_versions(self.spark, self.path(name))

    def current_path(self, name: str) -> str | None:
        found = self.versions(name)
        return f"{self.path(name)}/{found[-1]}" if found else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        current = self.current_path(name)
        if current is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        return self.spark.read.parquet(current)

    def replace(self, name: str, df: DataFrame, tag: str = "",
                partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as the new current version of ``name``; returns its folder."""
        target = f"{self.path(name)}/{new_version_name(tag)}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def publish(self, name: str, view: str) -> None:
        """Point ``view`` at the current version of ``name``.

        A read by that name sees one version only, from any session that shares
        the catalog; replacing the view is atomic and deletes nothing.
        """
        current = self.current_path(name)
        if current is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{current}`")

    def version_tagged(self, name: str, tag: str) -> str | None:
        """The newest committed version whose tag begins with ``tag``, if any."""
        marked = [v for v in self.versions(name) if f"-{tag}" in v]
        return f"{self.path(name)}/{marked[-1]}" if marked else None


def register_bronze(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Make landed rows queryable by name without loading them; re-registering replaces it."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def create_table(store: TableStore, name: str, schema, if_not_exists: bool = True) -> str | None:
    """Declare an empty typed table (column comments kept in the schema metadata).

    With ``if_not_exists`` an existing table is left alone and None is returned.
    """
    if if_not_exists and store.exists(name):
        return None
    empty = store.spark.createDataFrame([], schema)
    return store.replace(name, empty, tag="declared")

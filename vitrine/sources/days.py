"""Tables kept by day, of which a load replaces only the days that it changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.writers import add_partitioned, read_partitioned, write_partitioned

DAY = "day"


def days_of(df: DataFrame, *times: str) -> set[dt.date]:
    """The distinct UTC days of the given columns; one value per day reaches the driver."""
    found = df.select(F.explode(F.array_distinct(F.array(*[F.to_date(c) for c in times]))).alias(DAY)).distinct()
    return {r[0] for r in found.collect() if r[0] is not None}


class DayTable:
    """Rows with the day of their ``time`` column; ``key``, the first column of ``schema``, is never null.

    Every replaced day also stores a row of nulls, so that a day can become empty.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, time: str) -> None:
        self.spark, self.folder, self.time = spark, folder, time
        self._empty = spark.createDataFrame([], schema)
        self.columns = self._empty.columns

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """The rows of ``days``, by default all; none if nothing is stored."""
        try:
            stored = read_partitioned(self.spark, self.folder, DAY, None if days is None else sorted(days))
        except FileNotFoundError:
            return self._empty.limit(0)
        return stored.select(*self.columns).filter(F.col(self.columns[0]).isNotNull())

    def replace(self, rows: DataFrame, days: Collection[dt.date],
                finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Make ``rows`` the content of ``days``; other days and, until this is complete, the old rows stay.

        ``finish`` makes the table's columns and ``day`` from narrower rows once these have been moved to their day.
        """
        if not days:
            return
        blank = (self.spark.createDataFrame([(d,) for d in sorted(days)], f"{DAY} date")
                 .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema], DAY))
        dated = rows.select(*rows.columns, F.to_date(self.time).alias(DAY)).unionByName(blank)
        write_partitioned(dated, self.folder, DAY, self.columns[:1],
                          finish=finish or (lambda moved: moved.select(*self.columns, DAY)))

    def add(self, rows: DataFrame) -> None:
        """Store ``rows`` besides those that their days have.

        They are written where they are, so a task should have those of a few days.
        """
        add_partitioned(rows.select(*self.columns, F.to_date(self.time).alias(DAY)), self.folder, DAY, self.columns[:1])

    def merge(self, rows: DataFrame, keys: DataFrame, days: Collection[dt.date]) -> None:
        """Replace the stored rows whose key columns are in ``keys`` by ``rows``; both lie within ``days``."""
        self.replace(self.read(days).join(keys, keys.columns, "left_anti").unionByName(rows.select(*self.columns)), days)

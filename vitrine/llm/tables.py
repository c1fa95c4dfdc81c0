"""Intermediate tables: written once where all executors can read them, and joined by their size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.runtime import checkpoint_dir

BROADCAST_ROWS = 500_000


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared work folder and read it back."""
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for a broadcast join if it is small.

    Up to ``BROADCAST_ROWS`` rows, some 30 MB, every task gets a copy, which
    spares the other side of the join a shuffle. A larger table is shuffled.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_own_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, row)``: ids by which a text can be told even where ``docs`` has an id with several texts.

    Such an id stays with one of its texts, and the others, like texts without an
    id, get the hash of both. Rows with equal id and text share their id. ``row``
    holds the other columns of ``docs``.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(*others).alias("row"))
    digest = F.xxhash64("text")
    first = store(rows.groupBy(F.col("id").alias("shared")).agg(F.min(digest).alias("first"), F.max(digest).alias("last"))
                  .filter("first != last or shared is null").drop("last"))
    if first.isEmpty():
        return rows
    other = F.col("id").isNull() | (F.col("shared").isNotNull() & (digest != F.col("first")))
    return rows.join(sized(first), F.col("id") == F.col("shared"), "left").select(
        F.when(other, F.xxhash64("id", "text")).otherwise(F.col("id")).alias("id"), "text", "row")

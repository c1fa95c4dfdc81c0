"""Positions and successors of rows inside groups, without one task per group.

A plain ``row_number().over(Window.partitionBy(group))`` sorts each group in
one task, so one session holding a third of all events would stall the job.
Here the group is cut into chunks by a bucket of its leading order column;
rows are numbered within ``(group, chunk)``, and a small per-chunk summary
(one row per chunk) supplies the offset of each chunk. Successors are looked up
within chunks of positions, which spread a long group over many tasks too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.staging import materialize

DEFAULT_CHUNK = 4096


def number_within(df: DataFrame, group: str, order: Sequence[str], chunk: Column,
                  position: str = "step") -> DataFrame:
    """Add the 1-based position of each row within ``group`` under ``order``.

    ``chunk`` must be non-decreasing in ``order`` (a bucket of the first order
    column), and ``order`` must be unique within a group for positions to be
    repeatable. The chunk-numbered rows are read twice (for the chunk sizes and
    for the positions), so they are materialized once; pass only the columns
    you need. Only groups of several chunks have offsets to add; while they are
    few, no row is shuffled for them. Rows without a group or chunk are left out.
    """
    ck, local = "__chunk", "__local"
    chunked = df.withColumn(ck, chunk)
    w = Window.partitionBy(group, ck).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = materialize(chunked.withColumn(local, F.row_number().over(w)))
    sizes = numbered.groupBy(group, ck).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy(F.col(ck).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(sizes.withColumn("__offset", F.sum("__n").over(before))
                          .filter(F.col("__offset") > 0).drop("__n"))
    return (numbered.dropna(subset=[group, ck]).join(offsets, [group, ck], "left")
            .withColumn(position, (F.coalesce("__offset", F.lit(0)) + F.col(local)).cast("bigint"))
            .drop(ck, local, "__offset"))


def with_successors(numbered: DataFrame, group: str, cols: Sequence[str], offsets: Sequence[int],
                    position: str = "step", prefix: str = "next") -> DataFrame:
    """Attach ``cols`` of the rows ``k`` positions later, for each ``k`` in ``offsets``.

    Columns are named ``<prefix><k>_<col>``; they are NULL past the group's end.
    Rows are shuffled once, by group and chunk of positions, and the first rows
    of a chunk are copied to the one before, whose last rows look ahead to them.
    """
    chunk_at = lambda at: F.floor(at / F.lit(DEFAULT_CHUNK))
    own = chunk_at(F.col(position))
    seen_from = F.sequence(chunk_at(F.col(position) - F.lit(max(offsets, default=0))), own)
    ahead = Window.partitionBy(group, "__chunk").orderBy(position)
    return (numbered.withColumn("__chunk", F.explode(seen_from))
            .withColumns({f"{prefix}{k}_{c}": F.first(c).over(ahead.rangeBetween(k, k)) for k in offsets for c in cols})
            .filter(F.col("__chunk") == own).drop("__chunk"))

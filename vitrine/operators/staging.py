"""Materializing an intermediate that a plan reads more than once.

With adaptive execution on, Spark does not reliably reuse a shuffle that two
branches of one plan share, so each branch would recompute the cleaning from
the scan. The intermediate is written once, as Parquet, to the session's shared
checkpoint folder, and the lineage is cut there, which also means a lost
executor never replays the upstream stages. A reliable RDD checkpoint would do
the same but stores every row uncompressed, at several times the size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.runtime import checkpoint_dir

BROADCAST_ROWS = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new folder of the shared checkpoint folder and read it from there."""
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few(keys: DataFrame) -> DataFrame:
    """``keys``, rows of a column or two, marked for a broadcast join unless there are many."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def found_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """The keys of ``stored`` that are in ``keys``.

    A load mostly brings new keys. Looking them up by the key columns alone tells
    which stored rows matter, and those few are then read without a shuffle of the table.
    """
    return few(materialize(stored.select(*keys.columns).join(keys, keys.columns, "left_semi")))

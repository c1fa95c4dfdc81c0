"""A uniform shuffle of a table into shards whose row counts differ by at most one.

The table's files are cut into blocks of rows. How many rows of each block go
to each shard is drawn from the multivariate hypergeometric distribution, the
law that these counts have when all rows are shuffled at once. Every block then
permutes its rows and deals them by its counts; the rows are exchanged and
permuted again inside their shard. So every order of the rows is equally likely,
yet no task sees more than one block or one cell of a shard.

All draws come from seeds and the fixed places of rows in files, so a task that
runs again after a lost executor deals its rows as before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 20
CELL_ROWS = 50_000
_NUMPY_LIMIT = 10 ** 9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int,
                   limit: int = _NUMPY_LIMIT) -> int:
    """How many of ``drawn`` rows are among the ``good`` ones; for counts of any size.

    numpy draws up to ``limit``. Beyond it, a flat centre with exponential tails
    covers the probabilities around the likeliest count, and draws from it are
    accepted by their share of that cover.
    """
    if max(good, bad) < limit:
        return int(rng.hypergeometric(good, bad, drawn))
    low, high = max(0, drawn - bad), min(good, drawn)
    log_ways = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    log_share = lambda x: log_ways(good, x) + log_ways(bad, drawn - x) - log_ways(good + bad, drawn)
    mode = min(max((drawn + 1) * (good + 1) // (good + bad + 2), low), high)
    top = math.exp(log_share(mode))
    centre = 1 + top / 2
    while True:
        if rng.random() <= centre / (1 + centre):
            away = rng.random() * centre / top
        else:
            away = (centre + rng.exponential()) / top
        found = mode + int(rng.choice((-1, 1))) * round(away)
        cover = math.log(rng.random() or 1e-300) + min(0.0, centre - top * away)
        if low <= found <= high and cover <= log_share(found) - math.log(top):
            return found


def _part(rng: np.random.Generator, sizes: list[int], rows: int) -> list[int]:
    """How ``rows`` rows, drawn from groups of these sizes, are spread over the groups."""
    taken, left = [], sum(sizes)
    for size in sizes:
        left -= size
        taken.append(hypergeometric(rng, size, left, rows) if rows else 0)
        rows -= taken[-1]
    return taken


def dealt(block: int, before: np.ndarray, sizes: list[int], seed: int) -> list[int]:
    """Rows that ``block`` sends to each shard: its row of the communication matrix.

    ``before`` holds the number of rows before each block, and the total at its
    end; ``sizes`` are the shard sizes. Halving the range of blocks, each time
    with a seed of its own, lets every task draw its row without the others'.
    """
    low, high = 0, len(before) - 1
    while high - low > 1:
        middle = (low + high) // 2
        left = _part(np.random.default_rng([seed, low, high]), sizes, int(before[middle] - before[low]))
        if block < middle:
            sizes, high = left, middle
        else:
            sizes, low = [a - b for a, b in zip(sizes, left)], middle
    return sizes


def _places(block: int, before: np.ndarray, sizes: list[int], cells: int, seed: int) -> pd.DataFrame:
    """Cell and sort key of every row of a block; the cells of a shard follow each other."""
    rng = np.random.default_rng([seed, block])
    order = rng.permutation(int(before[block + 1] - before[block]))
    shard = np.searchsorted(np.cumsum(dealt(block, before, sizes, seed)), order, side="right")
    return pd.DataFrame({"cell": shard * cells + rng.integers(cells, size=len(order)),
                         "key": rng.integers(np.iinfo(np.int64).max, size=len(order))})


def shuffle(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the place in the shard without gaps, to every row.

    ``docs`` must be a whole table as read from Parquet files; store a derived
    table first. Repeated rows and null values are dealt like all others, an
    empty table stays empty, and columns of ``docs`` named ``shard`` or ``slot``
    are replaced. Shards larger than ``CELL_ROWS`` rows are ordered in cells of
    about that size.
    """
    spark, file = docs.sparkSession, docs.metadataColumn("_metadata")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("row"),
                       F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("at"))
    number = F.floor(F.col("at") / BLOCK_ROWS).alias("number")
    counted = rows.groupBy("file", number).agg(F.count("*").alias("rows"), F.max("at").alias("last"))
    blocks = counted.orderBy("file", "number").toPandas()
    if (blocks["last"] % BLOCK_ROWS + 1 != blocks["rows"]).any():
        raise ValueError("the table must hold all rows of its files; store it first")
    before = np.concatenate([[0], np.cumsum(blocks["rows"])]).astype(np.int64)
    total = int(before[-1])
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    cells = max(1, math.ceil(sizes[0] / CELL_ROWS))
    known = spark.sparkContext.broadcast(
        (dict(zip(zip(blocks["file"].tolist(), blocks["number"].tolist()), range(len(blocks)))), before))

    @F.pandas_udf("cell long, key long")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        numbers, before = known.value
        current, places = None, None
        for files, at in batches:
            parts = []
            for (file, number), part in at.groupby([files, at // BLOCK_ROWS], sort=False):
                if current != (file, number):
                    current = (file, number)
                    places = _places(numbers[current], before, sizes, cells, seed)
                parts.append(places.iloc[part % BLOCK_ROWS].set_index(part.index))
            yield pd.concat(parts).sort_index() if parts else pd.DataFrame({"cell": [], "key": []}, dtype="int64")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["id"]:
                found = _places(block, known.value[1], sizes, cells, seed)["cell"].value_counts()
                yield pd.DataFrame({"cell": found.index, "rows": found})

    filled = (spark.range(len(blocks)).mapInPandas(count, "cell long, rows long")
              .groupBy("cell").agg(F.sum("rows").alias("rows")).toPandas().set_index("cell")["rows"]
              .reindex(range(shards * cells), fill_value=0).to_numpy().reshape(shards, cells))
    first = np.cumsum(filled, axis=1) - filled
    cell_table = spark.createDataFrame(pd.DataFrame({"of": np.arange(shards * cells), "first": first.ravel()}),
                                       "of long, first long")
    inside = Window.partitionBy("cell").orderBy("key", "file", "at")
    return (rows.select("row", "file", "at", place("file", "at").alias("to"))
            .select("row", "file", "at", "to.cell", "to.key")
            .withColumn("inside", F.row_number().over(inside))
            .join(F.broadcast(cell_table), F.col("cell") == F.col("of"))
            .select("row.*", F.floor(F.col("cell") / cells).cast("int").alias("shard"),
                    (F.col("first") + F.col("inside") - 1).alias("slot")))

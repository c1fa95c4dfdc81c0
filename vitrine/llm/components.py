"""Groups of linked rows, found without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import sized, store


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Each round ties the neighbours of every id to the smallest of them, first
    the larger ones, then the smaller ones, until nothing changes. The number
    of rounds grows with the logarithm of the longest chain. Null ids and links
    of an id with itself are ignored.
    """
    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a != b").distinct())
    size = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = store(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        larger = store(both.join(sized(least), "a").filter("b > a and b != low")
                             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = store(larger.groupBy("a").agg(F.min("b").alias("low")))
        smaller = larger.join(sized(least), "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = store(smaller.unionByName(least.withColumnRenamed("low", "b")).distinct())
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == size:
            break
        size = found
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

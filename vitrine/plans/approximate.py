"""Approximate reports: sketches that stay cheap over all history."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.plans.sales import sales_rows, with_products

# Size of the HLL sketches (2^14 buckets, about 0.8% standard error). Small
# sets are held exactly as hash coupons, so days and categories with few
# distinct values get exact counts; the sketches are mergeable, so a daily
# sketch table can be unioned over any range of history.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: F.Column) -> F.Column:
    """Estimated distinct non-NULL values of ``col`` from an HLL sketch."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))).cast("bigint")


def approx_daily_visitors(clean: DataFrame) -> DataFrame:
    """Per UTC day: exact events, estimated distinct users and sessions."""
    return clean.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        distinct_estimate(F.when(F.col("user_id") != 0, F.col("user_id"))).alias("users_estimate"),
        distinct_estimate(F.when(F.col("session_id") != "UNKNOWN", F.col("session_id")))
        .alias("sessions_estimate"))


def approx_session_duration_quantiles(fact: DataFrame) -> DataFrame:
    """Per traffic source: exact sessions and sketched p50, p90, p99 durations."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return fact.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("__q")).select(
        "traffic_source", "sessions",
        *[F.col("__q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_distinct_buyers_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: exact units and the estimated number of distinct buyers."""
    rows = with_products(sales_rows(items), products, ("product_category",))
    return rows.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("units"),
        distinct_estimate(F.col("user_id")).alias("buyers_estimate"))


def misra_gries(counters: int):
    """A per-partition Misra-Gries summary of ``uri`` as a ``mapInPandas`` function.

    The returned closure only refers to pandas, so it ships to executors by
    value. Whenever more than ``2 * counters`` pages are tracked, the largest
    ``counters`` are kept and each is lowered by the next largest count; a
    page's count is then at most (partition rows / counters) below its truth.
    """
    def shrink(counts: dict, keep: int) -> dict:
        if len(counts) <= keep:
            return counts
        ordered = sorted(counts.items(), key=lambda kv: kv[1], reverse=True)
        cut = ordered[keep][1]
        return {k: v - cut for k, v in ordered[:keep] if v - cut > 0}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for batch in batches:
            for uri, n in batch["uri"].value_counts(dropna=False).items():
                counts[uri] = counts.get(uri, 0) + int(n)
            if len(counts) > 2 * counters:
                counts = shrink(counts, counters)
        counts = shrink(counts, counters)
        yield pd.DataFrame({"uri": pd.Series(list(counts), dtype="object"),
                            "n": pd.Series(list(counts.values()), dtype="int64")})

    return run


def approx_top_pages(clean: DataFrame, k: int = 50, counters: int = 2000) -> DataFrame:
    """Up to ``k`` most-viewed pages from one bounded-memory pass.

    Each partition keeps a bounded Misra-Gries summary (``misra_gries``); the
    summaries are summed by page, so an estimate is never above the true count
    and at most N / counters below it. With 2000 counters that is 0.05% of all
    rows, and every page above 1% of rows survives.
    """
    summaries = clean.select("uri").mapInPandas(misra_gries(counters),
                                                "uri string, n long")
    merged = summaries.groupBy("uri").agg(F.sum("n").cast("bigint").alias("views_estimate"))
    return merged.orderBy(F.col("views_estimate").desc(), F.col("uri")).limit(k)

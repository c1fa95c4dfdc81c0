"""Sketch tolerances, PageRank against a dense power iteration, and model quality."""

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans.graph import navigation_graph
from vitrine.plans.sales import sales_rows, with_products


def test_daily_visitor_estimates(spark, sf001):
    est = jobs.approx_daily_visitors(spark, sf001)
    clean = jobs.silver_events(spark, sf001)
    exact = clean.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count_distinct(F.when(F.col("user_id") != 0, F.col("user_id"))).alias("u"),
        F.count_distinct(F.when(F.col("session_id") != "UNKNOWN", F.col("session_id"))).alias("s"))
    for r in est.join(exact, "day").collect():
        assert abs(r.users_estimate - r.u) <= 0.05 * r.u
        assert abs(r.sessions_estimate - r.s) <= 0.05 * r.s


def test_distinct_buyer_estimates(spark, sf001):
    est = {r.product_category: r.buyers_estimate
           for r in jobs.approx_distinct_buyers_by_category(spark, sf001).collect()}
    sold = with_products(sales_rows(jobs.silver_order_items(spark, sf001)),
                         jobs.silver_products(spark, sf001), ("product_category",))
    for r in sold.groupBy("product_category").agg(F.count_distinct("user_id").alias("b")).collect():
        assert abs(est[r.product_category] - r.b) <= 0.05 * r.b


def test_duration_quantiles_are_close_in_rank(spark, sf001):
    fact = jobs.fact_sessions(spark, sf001).select("traffic_source", "duration_seconds").toPandas()
    for r in jobs.approx_session_duration_quantiles(spark, sf001).collect():
        values = np.sort(fact[fact.traffic_source == r.traffic_source].duration_seconds.to_numpy())
        n = len(values)
        assert r.sessions == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in set(values)
            lo, hi = np.searchsorted(values, got, "left"), np.searchsorted(values, got, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_pages_bounds(spark, sf001):
    clean = jobs.silver_events(spark, sf001)
    n = clean.count()
    truth = {r.uri: r.c for r in clean.groupBy("uri").agg(F.count("*").alias("c")).collect()}
    got = {r.uri: r.views_estimate for r in jobs.approx_top_pages(spark, sf001).collect()}
    assert len(got) <= 50
    for uri, c in truth.items():
        if c >= 0.01 * n:
            assert uri in got
    for uri, e in got.items():
        assert abs(e - truth[uri]) <= 0.001 * n
        assert not (truth[uri] < 0.005 * n and e >= 0.01 * n)


def test_page_rank_matches_power_iteration(spark, sf001):
    got = {r.uri: r for r in jobs.page_rank_navigation(spark, sf001).collect()}
    nodes, edges = navigation_graph(jobs.silver_events(spark, sf001))
    names = [r.uri for r in nodes.collect()]
    idx = {u: i for i, u in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for e in edges.collect():
        m[idx[e.dst], idx[e.src]] += e.weight
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        nxt = 0.15 / n + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
                                 + r[out == 0].sum() / n)
        if np.abs(nxt - r).max() < 1e-17:
            break
        r = nxt
    assert set(got) == set(names)
    assert abs(sum(g.rank for g in got.values()) - 1) < 1e-9
    for u in names:
        assert abs(got[u].rank - r[idx[u]]) <= 1e-6 * r[idx[u]]
        assert got[u].out_transitions == int(out[idx[u]])


def test_purchase_propensity_quality(spark, sf001):
    scores = jobs.purchase_propensity(spark, sf001)
    labels = jobs.fact_sessions(spark, sf001).select(
        "session_id", F.col("is_converted").cast("double").alias("y"))
    held = scores.join(labels, "session_id").filter(~F.col("is_training")).persist()
    assert scores.count() == labels.count()
    assert held.count() >= 1000
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(held)
    mean_score, rate = held.agg(F.avg("score"), F.avg("y")).first()
    assert auc >= 0.65 and abs(mean_score - rate) <= 0.05
    assert held.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_return_risk_scores_every_item(spark, sf001):
    scores = jobs.return_risk(spark, sf001)
    items = jobs.silver_order_items(spark, sf001).filter(
        F.coalesce(F.col("order_status") != "Cancelled", F.lit(True)))
    assert scores.count() == items.count()
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_customer_segments_cover_buyers(spark, sf001):
    segs = jobs.customer_segments(spark, sf001)
    buyers = jobs.customer_value(spark, sf001)
    assert segs.count() == buyers.count() == segs.select("user_id").distinct().count()
    assert sorted(r.segment for r in segs.select("segment").distinct().collect()) == [1, 2, 3, 4]

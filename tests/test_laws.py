"""Laws and properties of the jobs on the landed tables."""

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.operators.history import extend_scd2, merge_upsert
from vitrine.plans import dimensions, silver
from vitrine.sources.landed import read_landed, snapshot, snapshot_days


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_kept_plus_rejected_is_everything(spark, root):
    landed = read_landed(spark, root, "web_events").count()
    assert jobs.silver_events(spark, root).count() + jobs.silver_event_rejects(spark, root).count() == landed


def test_rule_counts_reconcile(spark, root):
    counts = {r.rule: r for r in jobs.quality_rule_counts(spark, root).collect()}
    landed = read_landed(spark, root, "web_events").count()
    assert counts["duplicate"].checked == landed
    raw = read_landed(spark, root, "web_events")
    chosen = silver.chosen_events(raw).withColumns(silver.event_rule_flags(jobs.YEAR_END))
    passing = chosen.filter("is_valid_id AND is_valid_created_at AND is_known_event_type").count()
    assert passing == jobs.silver_events(spark, root).count()
    assert counts["valid_id"].checked == counts["duplicate"].checked - counts["duplicate"].failed


def _check_history(df, key):
    rows = df.collect()
    by = {}
    for r in rows:
        by.setdefault(r[key], []).append(r)
    for versions in by.values():
        versions.sort(key=lambda r: r.effective_from)
        assert sum(r.is_current for r in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.effective_to == b.effective_from
        assert versions[-1].effective_to is None
    assert len({r[0] for r in rows}) == len(rows)


def test_type2_histories(spark, root):
    _check_history(jobs.dim_users(spark, root), "user_id")
    _check_history(jobs.dim_products(spark, root), "product_id")


def test_incremental_history_equals_rebuild(spark, root):
    full = sorted(map(tuple, jobs.dim_users(spark, root).collect()), key=str)
    grown = sorted(map(tuple, jobs.dim_users_incremental(spark, root).collect()), key=str)
    assert grown == full
    shoppers = read_landed(spark, root, "shoppers")
    newest = silver.silver_users(snapshot(shoppers, snapshot_days(shoppers)[-1]), jobs.YEAR_END)
    twice = extend_scd2(jobs.dim_users(spark, root), newest, "user_id", dimensions.USER_TRACKED,
                        snapshot_days(shoppers)[-1], "user_key")
    assert sorted(map(tuple, twice.collect()), key=str) == full


def test_merge_is_idempotent(spark, root):
    merged = jobs.merge_upsert_users(spark, root)
    shoppers = read_landed(spark, root, "shoppers")
    changes = silver.silver_users(snapshot(shoppers, snapshot_days(shoppers)[-1]), jobs.YEAR_END)
    again = merge_upsert(merged, changes, ["user_id"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    assert merged.select("user_id").distinct().count() == merged.count()


def test_facts_keep_row_counts(spark, root):
    assert jobs.fact_events(spark, root).count() == jobs.silver_events(spark, root).count()
    assert jobs.fact_order_items(spark, root).count() == jobs.silver_order_items(spark, root).count()
    orders = read_landed(spark, root, "shop_orders").select("order_id").distinct().count()
    assert jobs.fact_orders(spark, root).count() == orders


def test_gold_constraints_hold(spark, root):
    assert jobs.check_gold_constraints(spark, root).filter(F.col("violations") != 0).count() == 0


def test_sales_attributes_add_up(spark, root):
    totals = jobs.sales_by_attribute(spark, root).groupBy("attribute").agg(
        F.sum("units").alias("u"), F.sum("revenue").alias("r")).collect()
    assert len({(t.u, t.r) for t in totals}) == 1


def test_sample_is_a_subset(spark, root):
    sample = jobs.sample_events(spark, root)
    assert sample.count() == min(100, jobs.silver_events(spark, root).count())
    assert sample.join(jobs.silver_events(spark, root), sample.columns, "left_anti").count() == 0
    assert sample.select("id", "created_at").distinct().count() == sample.count()

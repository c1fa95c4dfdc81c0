"""Physical plans: no cross products or Python evaluation, one shuffle per silver table,
and key rules pushed into the Parquet scan."""

import pytest

from vitrine import jobs
from vitrine.operators.ordering import number_within, with_successors
from vitrine.operators.staging import materialize
from vitrine.plans import behaviour, graph

SILVER = ("silver_events", "silver_order_items", "silver_products", "silver_users",
          "silver_inventory_items", "silver_distribution_centers", "silver_orders")
REPORTS = ("conversion_by_source", "fact_sessions", "fact_events", "fact_order_items",
           "fact_orders", "daily_kpis", "top_products", "buyer_profiles", "dim_location",
           "dim_users", "order_reconciliation", "duplicate_report", "orphan_references",
           "event_frequency", "cart_abandonment")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SILVER)
def test_silver_tables_shuffle_at_most_once(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert plan.count("Exchange") <= 1


def test_event_rules_reach_the_scan(spark, sf001):
    plan = _plan(jobs.silver_events(spark, sf001))
    assert "GreaterThan(id,0)" in plan and "LessThanOrEqual(created_at" in plan
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", SILVER + REPORTS)
def test_no_cross_products_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_projection_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.late_arrival_report(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "created_at" in schema and "ingestion_date" in schema
    for unused in ("uri", "browser", "session_id", "city"):
        assert unused not in schema


@pytest.mark.parametrize("name", ("hourly_traffic", "daily_kpis", "purchase_sequences", "validate_orders"))
def test_stored_or_single_scans(spark, sf001, name):
    """Landed tables that are cleaned with a shuffle appear once at most in the final plan."""
    assert _plan(jobs.silver_events(spark, sf001)).count("web_events.parquet") == 1
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert all(plan.count(f"{table}.parquet") <= 1 for table in ("web_events", "shop_orders"))


def test_intermediates_are_stored_as_parquet(spark):
    """Rows of an RDD checkpoint would lie on disk uncompressed."""
    stored = materialize(spark.range(10).selectExpr("id", "struct(id, null as none_yet) is null as empty"))
    assert "FileScan parquet" in _plan(stored) and stored.count() == 10


def test_models_score_stored_features(spark, sf001):
    assert "web_events.parquet" not in _plan(jobs.purchase_propensity(spark, sf001))


def test_navigation_graph_joins_events_once(spark, sf001):
    for frame in graph.navigation_graph(jobs.clean_events(spark, sf001)):
        plan = _plan(frame)
        assert "Join" not in plan and "web_events.parquet" not in plan


def test_steps_before_a_purchase_are_numbered_once(spark, sf001):
    before, _ = behaviour._prefix_events(jobs.clean_events(spark, sf001))
    assert _plan(before).count("Join ") == 1


def test_short_groups_are_numbered_without_another_shuffle(spark):
    rows = spark.range(20).selectExpr("id", "if(id = 19, null, id % 2) as g")
    numbered = number_within(rows, "g", ["id"], rows["id"] - rows["id"] % 8)
    assert "Exchange hashpartitioning" not in _plan(numbered)
    assert {r.id: r.step for r in numbered.collect()} == {i: i // 2 + 1 for i in range(19)}


def test_successors_cross_chunks_in_one_shuffle(spark):
    rows = spark.range(1, 9001).selectExpr("'g' as g", "id as step", "id * 10 as v")
    ahead = with_successors(rows, "g", ["v"], [1, 2])
    assert _plan(ahead).count("Exchange") == 1 and "Join" not in _plan(ahead)
    expected = {i: tuple((i + k) * 10 if i + k <= 9000 else None for k in (1, 2)) for i in range(1, 9001)}
    found = ahead.collect()
    assert len(found) == 9000 and {r.step: (r.next1_v, r.next2_v) for r in found} == expected

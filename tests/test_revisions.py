"""Loads that revise earlier rows: the event stream and the daily gold load (events made up for the test)."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import increment, sessions, silver
from vitrine.schemas import WEB_EVENTS
from vitrine.sources.days import DayTable
from vitrine.streaming import events as stream

AS_OF = "2025-01-01 00:00:00"


def _event(id_, day, landed, city="Bonn", kind="page_view", session="s1", hour=9, position=1):
    at = dt.datetime(2024, 3, day, hour)
    return (id_, 5.0, position, session, at, "10.0.0.1", city, "NW", "53111", "Firefox", "Email", "/home", kind,
            dt.date(2024, 3, 1) + dt.timedelta(days=landed))


# First landings, then copies that differ: a better one, a worse one, an invalid one that is chosen, one beyond a month.
LANDINGS = [
    [_event(1, 1, 0), _event(2, 1, 0, hour=10, kind="purchase"), _event(3, 2, 1, session="s2"), _event(4, 2, 1, session="s3"),
     _event(-1, 2, 1), _event(5, 2, 1)[:4] + (dt.datetime(2031, 1, 1),) + _event(5, 2, 1)[5:]],
    [_event(1, 1, 2, city="Aachen"), _event(2, 1, 2, hour=10, city="Zons", kind="purchase"), _event(6, 3, 2, session="s1", hour=1)],
    [_event(3, 2, 40, city=None, kind="error", session="s2"), _event(4, 2, 60, city="Aachen", session="s1"), _event(1, 1, 61)],
]


def _same(found, wanted):
    found = found.select(*wanted.columns)
    assert found.exceptAll(wanted).count() == 0 and wanted.exceptAll(found).count() == 0


def test_stream_follows_differing_copies(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = spark.createDataFrame([], WEB_EVENTS)
    updates = (stream.update_sessions, stream.update_hourly)
    run = lambda: stream.run_event_tables(spark, f"{base}/landings", f"{base}/tables", f"{base}/checkpoint", AS_OF, updates, 1)
    for rows in (LANDINGS[0], LANDINGS[2], LANDINGS[1]):
        part = spark.createDataFrame(rows, WEB_EVENTS)
        part.repartition(2).write.mode("append").parquet(f"{base}/landings")
        landed = landed.unionByName(part)
        run()
        clean = silver.silver_events(landed, AS_OF)
        _same(stream.event_log(spark, f"{base}/tables", AS_OF).read(), clean)
        fact = sessions.fact_sessions(clean)
        metrics = stream.session_table(spark, f"{base}/tables").read()
        _same(metrics, fact.select(*metrics.columns))
        _same(stream.hourly_table(spark, f"{base}/tables").read(), stream.hourly_counts(clean))
    run()
    _same(stream.event_log(spark, f"{base}/tables", AS_OF).read(), clean)


def test_batch_that_stopped_half_way_is_merged_again(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = stream.event_log(spark, tables, AS_OF)
    batch = spark.createDataFrame(LANDINGS[0], WEB_EVENTS)
    stream.update_sessions(log, log.changes(batch), tables)
    changes = log.changes(batch)
    stream.update_sessions(log, changes, tables)
    log.commit(changes)
    metrics = stream.session_table(spark, tables).read()
    _same(metrics, sessions.fact_sessions(silver.silver_events(batch, AS_OF)).select(*metrics.columns))
    assert log.changes(batch).isEmpty()


def test_new_events_of_a_stored_day_are_added(spark):
    log = stream.event_log(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), AS_OF)
    landed = lambda *rows: log.changes(spark.createDataFrame(rows, WEB_EVENTS))
    log.commit(landed(_event(1, 1, 0), _event(2, 1, 0), _event(3, 2, 0)))
    log.commit(landed(_event(1, 1, 1), _event(4, 1, 1)))
    files = log.table.read().select("id", F.input_file_name().alias("file_path")).collect()
    newest = max(r.file_path for r in files).split("/day=")[0]
    assert [r.id for r in files if newest in r.file_path] == [4]
    log.commit(landed(_event(2, 1, 2, city="Aachen"), _event(5, 2, 2)))
    assert sorted((r.id, r.city) for r in log.read().collect()) == [
        (1, "Bonn"), (2, "Aachen"), (3, "Bonn"), (4, "Bonn"), (5, "Bonn")]


def test_stored_events_are_not_shuffled_to_find_those_replaced(spark):
    log = stream.event_log(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), AS_OF)
    log.commit(log.changes(spark.createDataFrame(LANDINGS[0], WEB_EVENTS)))
    changes = log.changes(spark.createDataFrame(LANDINGS[1], WEB_EVENTS))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = log.clean([dt.date(2024, 3, 1)], changes)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_added_rows_stay_in_their_task(spark):
    table = DayTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "id long, at timestamp", "at")
    table.add(spark.range(0, 40, 1, 2).withColumn("at", F.lit(dt.datetime(2024, 3, 1))))
    files = table.read().groupBy(F.input_file_name()).agg(F.min("id"), F.max("id")).collect()
    assert sorted(tuple(r)[1:] for r in files) == [(0, 19), (20, 39)]


def test_events_chosen_by_time_are_those_chosen_by_key(spark):
    rows = [_event(i % 300 + 1, i % 9 + 1, i % 5, city=f"c{i % 7}") for i in range(900)]
    rows += [_event(7, 2, i % 5, city=f"c{i % 11}") for i in range(900)]
    landed = spark.createDataFrame(rows, WEB_EVENTS).repartition(4)
    found = silver.chosen_by_time(landed)
    _same(found, silver.chosen_events(landed))
    assert "rangepartitioning(created_at" in found._jdf.queryExecution().executedPlan().toString()


FACTS = ("fact_events", "fact_sessions", "fact_order_items", "fact_orders")


def test_gold_load_equals_a_rebuild(spark, odd):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.table_name: r for r in jobs.load_gold_increment(spark, odd, target).collect()}
    gold = increment.GoldFacts(spark, target, jobs.YEAR_END, None, None, None)
    for name in FACTS:
        wanted = getattr(jobs, name)(spark, odd)
        _same(gold.read(name), wanted)
        assert first[name].row_count == wanted.count()
    again = jobs.load_gold_increment(spark, odd, target).collect()
    assert [(r.inserted, r.updated, r.deleted) for r in again] == [(0, 0, 0)] * 4
    assert {r.table_name: r.row_count for r in again} == {n: r.row_count for n, r in first.items()}


def test_change_counts(spark):
    rows = lambda *r: spark.createDataFrame(r, "id long, a string, b long")
    old, new = rows((1, None, 1), (2, "x", 1), (3, "x", None)), rows((1, None, 1), (2, None, 1), (4, "x", None))
    assert increment.compare(old, new, ["id"]) == (1, 1, 1)
    assert increment.compare(old, old.withColumn("b", F.col("b")), ["id"]) == (0, 0, 0)

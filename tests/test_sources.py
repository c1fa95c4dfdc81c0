"""Readers and writers on small files written by the tests (all rows made up for the test)."""

import datetime as dt
import os
import tempfile

import pytest

from vitrine import jobs
from vitrine.sources.writers import export_parquet, read_export, read_partitioned, write_partitioned

HEADER = "order_id,user_id,status,gender,created_at,returned_at,shipped_at,delivered_at,num_of_item\n"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_export_replaces_and_partitions_overwrite_only_their_dates(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), "s"), (2, dt.date(2024, 1, 2), "t")],
                               "id int, day date, session string")
    export_parquet(df, f"{base}/export")
    export_parquet(df.filter("id = 1"), f"{base}/export")
    assert read_export(spark, f"{base}/export").count() == 1
    write_partitioned(df, f"{base}/parts", "day", ["session"])
    version = next(os.scandir(f"{base}/parts")).path
    assert {"day=2024-01-01", "day=2024-01-02"} <= set(os.listdir(version))
    write_partitioned(spark.createDataFrame([(3, dt.date(2024, 1, 2), "u")], df.schema),
                      f"{base}/parts", "day", ["session"])
    back = sorted((r.id, r.day) for r in read_partitioned(spark, f"{base}/parts", "day").collect())
    assert back == [(1, dt.date(2024, 1, 1)), (3, dt.date(2024, 1, 2))]


def test_partitioned_events_round_trip(spark, sf001):
    back = jobs.write_events_partitioned(spark, sf001)
    clean = jobs.silver_events(spark, sf001)
    assert back.count() == clean.count()
    assert back.drop("event_date").exceptAll(clean).count() == 0


def test_gold_star_counts_match_queries(spark, sf001):
    built = {r.table_name: r.row_count for r in jobs.build_gold_star(spark, sf001).collect()}
    assert len(built) == 14
    assert built["fact_events"] == jobs.fact_events(spark, sf001).count()
    assert built["fact_sessions"] == jobs.fact_sessions(spark, sf001).count()
    assert built["dim_users"] == jobs.dim_users(spark, sf001).count()
    assert built["dim_time"] == 86400
    again = {r.table_name: r.row_count for r in jobs.build_gold_star(spark, sf001).collect()}
    assert again == built


def test_event_export_is_snappy_parquet(spark, sf001):
    back = jobs.export_events_parquet(spark, sf001)
    files = [f for f in back.inputFiles() if f.endswith(".parquet")]
    assert files and all(".snappy." in f for f in files)
    assert back.count() == jobs.silver_events(spark, sf001).count()

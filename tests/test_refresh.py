"""The daily silver refresh over several days, corrected landings and named tables (rows made up for the test)."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.plans import dimensions, silver

DAY = [dt.date(2024, 1, d) for d in (1, 2, 3)]


def _land(spark, folder, ids, day):
    spark.createDataFrame([(i, day) for i in ids], "id long, ingestion_date date").write.mode("append").parquet(folder)


def test_products_from_text(spark):
    rows = spark.createDataFrame(
        [("1", "9.50", "10.00"), ("2", "abc", "10.00")], "id string, cost string, retail_price string")
    rows = rows.select("*", *(F.lit("x").alias(c) for c in ("sku", "name", "brand", "category", "department")),
                       F.lit("4").alias("distribution_center_id"))
    found = {r.product_id: r for r in silver.silver_products(rows, "2024-01-01").collect()}
    assert found["1"].is_profitable is True and found["1"].unit_cost == Decimal("9.5")
    assert found["2"].is_profitable is None and found["2"].unit_cost is None


def test_calendar_values(spark):
    holidays = spark.createDataFrame([(dt.date(2024, 1, 1), "New Year's Day")], "full_date date, holiday_name string")
    rows = {r.full_date: r for r in dimensions.dim_date(spark, dt.date(2023, 12, 31), dt.date(2024, 1, 7), holidays).collect()}
    assert len(rows) == 8
    first = rows[dt.date(2024, 1, 1)]
    assert (first.date_sk, first.day_name, first.day_of_week, first.week_of_year) == (20240101, "Monday", 2, 0)
    assert first.holiday_name == "New Year's Day" and not first.is_weekend
    assert rows[dt.date(2023, 12, 31)].week_of_year == 53 and rows[dt.date(2024, 1, 7)].week_of_year == 1
    assert rows[dt.date(2024, 1, 7)].is_weekend and rows[dt.date(2024, 1, 7)].holiday_name is None


def test_ranks_that_do_not_settle_are_an_error(spark, sf001):
    from vitrine import jobs
    from vitrine.plans import graph
    with pytest.raises(RuntimeError):
        graph.page_rank(jobs.clean_events(spark, sf001), max_iterations=2)

"""Hand-written rows for the cleaning rules, including odd ones (NULL keys, copies, bad text)."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.functions import surrogate_key, title_case
from vitrine.operators.dedupe import first_per_key, latest_per_key
from vitrine.plans import silver
from vitrine.schemas import CATALOG_PRODUCTS, FULFILLMENT_CENTERS, SHOPPERS, WEB_EVENTS

AS_OF = "2025-01-01 00:00:00"
T = dt.datetime(2024, 5, 1, 10, 0, 0, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc)
EXACT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.date(2024, 5, 1)


def event(i, ts=T, user=1.0, etype="page_view", city="Reno", session="s1", day=DAY):
    return (i, user, 1, session, ts, "10.0.0.1", city, "NV", "01234", "Chrome", "Search", "/home",
            etype, day)


def test_event_rules(spark):
    rows = [
        event(1), event(1),                                # an exact copy: one row
        event(2), event(2, ts=T + dt.timedelta(hours=1)),  # one id at two times: two rows
        event(None), event(0), event(-1),                  # invalid ids
        event(3, ts=None), event(4, ts=LATER), event(5, ts=EXACT),
        event(6, etype="Purchase"), event(7, etype="Page View"), event(8, etype=None),
        event(9, user=None), event(10, user=123.0),
        event(11, city=None), event(12, city=""),
    ]
    raw = spark.createDataFrame(rows, WEB_EVENTS)
    out = {(r.id, r.created_at): r for r in silver.silver_events(raw, AS_OF).collect()}
    ids = sorted(k[0] for k in out)
    assert ids == [1, 2, 2, 5, 9, 10, 11, 12]
    by_id = {k[0]: v for k, v in out.items()}
    assert by_id[9].user_id == 0 and by_id[10].user_id == 123
    assert by_id[11].city == "UNKNOWN" and by_id[12].city == ""
    rejects = silver.silver_event_rejects(raw, AS_OF)
    assert rejects.count() + len(out) == len(rows)


def test_invalid_winner_drops_its_group(spark):
    # The chosen copy (lowest user id) has an unknown type, so the valid copy must not replace it.
    raw = spark.createDataFrame([event(1, user=1.0, etype="cancel"), event(1, user=2.0)], WEB_EVENTS)
    assert silver.silver_events(raw, AS_OF).count() == 0


def test_title_case_and_completion_flag(spark):
    df = spark.createDataFrame([("complete",), ("Complete",), ("Complete ",), ("in transit",),
                                ("in-transit",), (None,), ("",)], "status string")
    got = df.select(title_case("status").alias("t")).collect()
    assert [r.t for r in got] == ["Complete", "Complete", "Complete ", "In Transit", "In-Transit",
                                  None, ""]


def test_order_items_latest_and_flags(spark):
    schema = ("id bigint, order_id bigint, user_id bigint, product_id bigint, inventory_item_id bigint, "
              "status string, created_at timestamp, shipped_at timestamp, delivered_at timestamp, "
              "returned_at timestamp, sale_price decimal(38,9)")
    rows = [(1, 1, 1, 1, 1, "Processing", T, None, None, None, Decimal("5")),
            (1, 1, 1, 1, 1, "complete", T + dt.timedelta(days=1), None, None, None, Decimal("5")),
            (2, 1, 1, 1, 2, "Returned", T, None, None, None, Decimal("5")),
            (None, 1, 1, 1, 3, "Complete", T, None, None, None, None),
            (None, 1, 1, 1, 4, "Complete", None, None, None, None, None)]
    out = {r.order_item_id: r for r in
           silver.silver_order_items(spark.createDataFrame(rows, schema)).collect()}
    assert out[1].order_status == "Complete" and out[1].is_fully_completed is False
    assert out[2].was_returned is False
    assert out[None].inventory_item_id == 3


def test_products_markup_and_defaults(spark):
    rows = [(1, Decimal("0"), None, None, None, Decimal("1.005"), "Men", "A", 1, DAY),
            (2, Decimal("0"), "c", "n", "b", Decimal("1.004999999"), "Men", "B", 1, DAY),
            (3, Decimal("5"), "c", "n", "b", Decimal("5"), "Men", "C", 1, DAY),
            (4, None, "c", "n", "b", Decimal("5"), "Men", "D", 1, DAY),
            (None, Decimal("1"), "c", "n", "b", Decimal("2"), "Men", "E", 1, DAY),
            (None, Decimal("1"), "c", "n", "b", Decimal("3"), "Men", "F", 1, DAY)]
    out = silver.silver_products(spark.createDataFrame(rows, CATALOG_PRODUCTS), AS_OF).collect()
    by = {r.product_id: r for r in out}
    assert by[1].absolute_markup == Decimal("1.01") and by[1].product_name == "Unnamed Product"
    assert by[2].absolute_markup == Decimal("1.00")
    assert by[3].is_profitable is False and by[3].absolute_markup == Decimal("0.00")
    assert by[4].is_profitable is None and by[4].absolute_markup is None
    assert len([r for r in out if r.product_id is None]) == 1


def account(i, age=30, email="a@b.c", last="Doe", created=T):
    return (i, "Jo", last, email, age, None, None, "1 Main St", None, None, "US", 1.0, 2.0,
            "Search", created, DAY)


def test_user_bands_names_and_email(spark):
    ages = [17, 18, 34, 35, 54, 55, None]
    rows = [account(i, age=a) for i, a in enumerate(ages)]
    rows += [account(10, email="A@B.c"), account(11, email="@b.c"), account(12, email="a@b"),
             account(13, email=None), account(14, last=None)]
    # Two versions of one account: the later signup time wins.
    rows += [account(20, created=T), account(20, age=99, created=T + dt.timedelta(days=1))]
    out = {r.user_id: r for r in silver.silver_users(spark.createDataFrame(rows, SHOPPERS), AS_OF).collect()}
    assert [out[i].age_group for i in range(7)] == ["Under 18", "18-34", "18-34", "35-54", "35-54",
                                                    "55+", "55+"]
    assert [out[i].is_valid_email_format for i in (10, 11, 12, 13)] == [True, True, False, None]
    assert out[10].email_address == "a@b.c"
    assert out[14].full_name is None and out[0].full_name == "Jo Doe"
    assert out[0].gender == "Not Specified" and out[0].zip_code == "N/A"
    assert out[20].age == 99


def test_center_state_codes(spark):
    rows = [(1, "Reno NV", 1.0, 2.0), (2, "Newark NJ ", None, None), (3, None, None, None),
            (1, "Reno NV", 1.0, 2.0)]
    out = {r.dist_center_id: r for r in
           silver.silver_distribution_centers(spark.createDataFrame(rows, FULFILLMENT_CENTERS)).collect()}
    assert out[1].state_code == "NV" and out[2].state_code == "J" and out[3].state_code is None
    assert out[3].clean_center_name == "Unknown Location"


def test_surrogate_key_encoding(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None), (None, "a")], "x string, y string")
    keys = [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    assert len(set(keys)) == 4
    assert keys[0] == hashlib.sha256("2:ab1:c".encode()).hexdigest()
    assert keys[2] == hashlib.sha256("1:a-".encode()).hexdigest()


def test_dedupe_ignores_input_order(spark):
    rows = [(k % 7, k, f"v{k % 3}") for k in range(200)] + [(None, 1, "x"), (None, 0, "y")]
    df = spark.createDataFrame(rows, "k int, n int, s string")
    a = sorted(map(tuple, first_per_key(df, ["k"], [F.col("s"), F.col("n")]).collect()), key=str)
    b = sorted(map(tuple, first_per_key(df.orderBy(F.rand(3)).repartition(5), ["k"],
                                        [F.col("s"), F.col("n")]).collect()), key=str)
    assert a == b and len(a) == 8
    again = first_per_key(first_per_key(df, ["k"], [F.col("s"), F.col("n")]), ["k"],
                          [F.col("s"), F.col("n")])
    assert sorted(map(tuple, again.collect()), key=str) == a
    newest = latest_per_key(df, ["k"], "n").filter(F.col("k") == 0).first()
    assert newest.n == 196


def test_validate_splits_rows_and_defaults_fill_nulls(spark):
    from vitrine.operators.validation import fill_defaults, validate
    df = spark.createDataFrame([(1, None), (-1, "x"), (None, "")], "n int, s string")
    kept, rejected = validate(df, {"positive": F.col("n") > 0})
    assert kept.count() == 1 and rejected.count() == 2
    assert [r.s for r in fill_defaults(df, {"s": "UNKNOWN"}).orderBy("n").collect()] == ["", "x", "UNKNOWN"]


def test_register_and_declare_twice_is_harmless(spark, tmp_path):
    from vitrine.schemas import GOLD
    from vitrine.sources.tables import TableStore, create_table, register_bronze
    df = spark.createDataFrame([(1,)], "id int")
    register_bronze(spark, "bronze_probe", df)
    assert register_bronze(spark, "bronze_probe", df).count() == 1
    store = TableStore(spark, str(tmp_path))
    assert create_table(store, "dim_browser", GOLD["dim_browser"]) is not None
    assert create_table(store, "dim_browser", GOLD["dim_browser"]) is None
    read = store.read("dim_browser")
    assert read.count() == 0 and read.schema["browser_key"].metadata["comment"] == "Hash key"


def test_lookup_key_keeps_rows_and_matches_nulls(spark):
    from vitrine.operators.lookup import lookup_key
    fact = spark.createDataFrame([(1, "a"), (2, None), (3, "zz"), (4, "a")], "n int, k string")
    dim = spark.createDataFrame([("a", "key-a"), (None, "key-null")], "k string, key string")
    got = {r.n: r.key for r in lookup_key(fact, dim, ["k"], ["key"]).collect()}
    assert got == {1: "key-a", 2: "key-null", 3: None, 4: "key-a"}


def test_lookup_version_picks_the_range_holding_the_day(spark):
    from vitrine.operators.lookup import lookup_version
    fact = spark.createDataFrame([(1, 7, dt.date(2024, 1, 5)), (2, 7, dt.date(2024, 3, 1)),
                                  (3, 0, dt.date(2024, 3, 1)), (4, 9, dt.date(2024, 3, 1))],
                                 "n int, user_id bigint, day date")
    dim = spark.createDataFrame([(7, dt.date(1900, 1, 1), dt.date(2024, 2, 1), "v1"),
                                 (7, dt.date(2024, 2, 1), None, "v2")],
                                "user_id bigint, effective_from date, effective_to date, user_key string")
    out = lookup_version(fact, dim, "user_id", F.col("day"), ["user_key"], skip=F.col("user_id") == 0)
    got = {r.n: r.user_key for r in out.collect()}
    assert got == {1: "v1", 2: "v2", 3: None, 4: None}

"""Snapshot changes, baskets and recommendations on small tables made up for the test."""

import datetime as dt
import itertools
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import baskets, sales, snapshots


def test_changes_replay_to_the_latest_snapshot(spark):
    day = [dt.date(2024, 1, d) for d in (1, 5, 9)]
    rows = [(1, "a", 1.0, day[0]), (1, "a", 1.0, day[0]), (2, None, 2.0, day[0]), (3, "c", 3.0, day[0]),
            (1, "A", 1.0, day[1]), (2, None, 2.0, day[1]), (1, "A", None, day[2]), (3, "c", 3.0, day[2]), (4, "d", None, day[2])]
    table = spark.createDataFrame(rows, "id long, name string, cost double, ingestion_date date")
    changes = snapshots.snapshot_changes(table)
    found = {(r.snapshot_date, r.id): (r.change, r.changed_columns) for r in changes.collect()}
    assert found == {
        (day[0], 1): ("insert", []), (day[0], 2): ("insert", []), (day[0], 3): ("insert", []), (day[1], 1): ("update", ["name"]),
        (day[1], 3): ("delete", []), (day[2], 1): ("update", ["cost"]), (day[2], 2): ("delete", []), (day[2], 3): ("insert", []),
        (day[2], 4): ("insert", [])}
    assert sorted(map(tuple, snapshots.replay(changes).collect())) == sorted(r[:3] for r in rows if r[3] == day[2])


def test_pairs_of_a_giant_basket_are_split(spark):
    rows = [(1, p) for p in range(40)] + [(2, 3), (2, 5), (3, 5), (4, 3), (4, 5), (4, 50)]
    items = spark.createDataFrame(rows, "order_id long, product_id long").cache()
    found = {(r.a, r.b): r.together for r in baskets.pair_counts(items, "order_id", "product_id", block=7).collect()}
    wanted = Counter()
    for _, group in itertools.groupby(rows, key=lambda r: r[0]):
        wanted.update(itertools.combinations(sorted(p for _, p in group), 2))
    assert found == dict(wanted)


def test_recommendations_are_new_and_beat_half_the_best_sellers(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = jobs.product_recommendations(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model").cache()
    sold = sales.sales_rows(jobs.clean_order_items(spark, root)).select("user_id", "product_id", "order_created_at").toPandas()
    early = sold["order_created_at"] < "2024-10-01"
    had = sold[early].groupby("user_id")["product_id"].agg(set)
    later = sold[~early].groupby("user_id")["product_id"].agg(set)
    best = sold[early]["product_id"].value_counts().index.tolist()
    rows = found.toPandas().sort_values(["user_id", "rank"])
    lists = rows.groupby("user_id")["product_id"].agg(list)
    assert set(lists.index) == set(had.index) and (lists.map(len) == 10).all() and (lists.map(set).map(len) == 10).all()
    assert not any(had[u] & set(lists[u]) for u in lists.index)
    assert (rows.groupby("user_id")["score"].diff().dropna() <= 0).all()
    assert (rows.groupby("user_id")["rank"].agg(list).map(lambda r: r == list(range(1, 11)))).all()
    users = [u for u in later.index if u in had.index and later[u] - had[u]]
    share = lambda pick: sum(bool((later[u] - had[u]) & set(pick(u))) for u in users) / len(users)
    own, plain = share(lists.get), share(lambda u: list(itertools.islice((p for p in best if p not in had[u]), 10)))
    assert own >= plain / 2 and own >= 0.8 * plain, (own, plain, len(users))


def test_few_products_give_few_recommendations(spark):
    bought = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 3)], "user_id long, product_id long").cache()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    baskets.train_recommendations(bought, folder)
    found = baskets.recommend(bought, folder).groupBy("user_id").agg(F.sort_array(F.collect_list("product_id")).alias("p")).collect()
    assert {r.user_id: r.p for r in found} == {1: [3], 2: [2, 3], 3: [1, 2]}

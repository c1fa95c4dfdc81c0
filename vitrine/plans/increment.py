"""Daily load of the gold facts: newly landed rows change only what depends on them.

Next to the facts, the load keeps the chosen landed row of every event, order
and order item, because a later row has to be compared with it. From the rows
that win that comparison follow the facts to compute anew: the events
themselves, the sessions that hold them, and orders of changed items. Facts are
written before the chosen rows, so a load that stopped half-way is done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.dedupe import latest_per_key
from vitrine.operators.history import merge_upsert
from vitrine.operators.staging import few, found_keys, materialize
from vitrine.plans import facts, sessions, silver
from vitrine.plans.event_log import EventLog
from vitrine.plans.revisions import revise_sessions
from vitrine.sources.days import DAY, DayTable, days_of
from vitrine.sources.tables import TableStore

FACT_EVENTS = ("event_id bigint, created_at timestamp, date_sk bigint, time_sk bigint, user_id bigint, user_key string, "
               "session_id string, event_type_key string, traffic_source_key string, page_key string, browser_key string, "
               "location_key string, product_id bigint")
FACT_SESSIONS = ("session_id string, user_id bigint, started_at timestamp, ended_at timestamp, duration_seconds bigint, "
                 "event_count bigint, is_bounce boolean, is_converted boolean, traffic_source string, browser string, "
                 "city string, state string, postal_code string, date_sk bigint, time_sk bigint, traffic_source_key string, "
                 "browser_key string, location_key string")
COUNTS = "table_name string, inserted bigint, updated bigint, deleted bigint, row_count bigint"


def compare(old: DataFrame, new: DataFrame, keys: list[str]) -> tuple[int, int, int]:
    """Rows inserted, updated and deleted between two states of the same keys; null equals null.

    Each state has a key once. Mostly ``old`` is far smaller, so only the new rows of its keys are compared.
    """
    others = [c for c in new.columns if c not in keys]
    side = lambda df, name: df.select(*keys, F.struct(*others).alias(name))
    both = side(new.join(few(old.select(*keys)), keys, "left_semi"), "new").join(side(old, "old"), keys)
    kept, updated = both.agg(F.count("*"), F.count_if(~F.col("old").eqNullSafe(F.col("new")))).first()
    return new.count() - kept, updated, old.count() - kept


class GoldFacts:
    """The four fact tables below ``folder``, with the dimensions their keys come from.

    ``users`` and ``products`` are account and product histories, ``accounts``
    the cleaned accounts.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.datetime | str, users: DataFrame,
                 products: DataFrame, accounts: DataFrame) -> None:
        self.users, self.products, self.accounts = users, products, accounts
        self.log = EventLog(spark, f"{folder}/chosen_events", as_of)
        self.events = DayTable(spark, f"{folder}/fact_events", FACT_EVENTS, "created_at")
        self.sessions = DayTable(spark, f"{folder}/fact_sessions", FACT_SESSIONS, "started_at")
        self.store, self.spark = TableStore(spark, folder), spark

    def read(self, name: str) -> DataFrame:
        """The current rows of a fact table."""
        return {"fact_events": self.events, "fact_sessions": self.sessions}.get(name, self.store).read(
            *(() if name in ("fact_events", "fact_sessions") else (name,)))

    def load(self, events: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Merge newly landed rows into all facts; returns what changed per table. Repeating a load changes nothing."""
        counts = [*self._load_events(events), *self._load_orders(orders, lines)]
        return self.spark.createDataFrame([(name, *changed, self.read(name).count()) for name, changed in counts], COUNTS)

    def _load_events(self, landed: DataFrame) -> list[tuple[str, tuple[int, int, int]]]:
        changes = self.log.changes(landed)
        if changes.isEmpty():
            return [("fact_events", (0, 0, 0)), ("fact_sessions", (0, 0, 0))]
        keys = changes.select(F.col("id").alias("event_id"), "created_at")
        days = days_of(changes, "created_at")
        known = found_keys(self.events.read(days), keys)
        old = materialize(self.events.read(days).join(known, keys.columns, "left_semi"))
        clean = silver.clean_chosen_events(changes)
        revised = clean.join(known.withColumnRenamed("event_id", "id"), ["id", "created_at"], "left_semi")
        new = materialize(facts.fact_events(revised, self.users))
        self.events.replace(facts.versioned_events(self.log.clean(days, changes), self.users), days,
                            lambda moved: facts.event_keys(moved, DAY))
        _, updated, deleted = compare(old, new, keys.columns)
        counts = [("fact_events", (clean.count() - new.count(), updated, deleted)),
                  ("fact_sessions", compare(*revise_sessions(self.log, changes, self.sessions, sessions.fact_sessions),
                                            ["session_id"]))]
        self.log.commit(changes)
        return counts

    def _stored(self, name: str, like: DataFrame) -> DataFrame:
        return self.store.read(name) if self.store.exists(name) else like.limit(0)

    def _newer(self, name: str, landed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Chosen rows that ``landed`` changes, and the stored ones they replace."""
        stored = self._stored(name, landed)
        old = materialize(stored.join(found_keys(stored, landed.select(key)), key, "left_semi").select(*landed.columns))
        chosen = latest_per_key(old.unionByName(landed), [key], "created_at")
        return materialize(chosen.exceptAll(old)), old

    def _merge(self, name: str, new: DataFrame, key: str) -> tuple[int, int, int]:
        stored = self._stored(name, new)
        old = materialize(stored.join(found_keys(stored, new.select(key)), key, "left_semi"))
        changed = compare(old, new, [key])
        if any(changed):
            self.store.replace(name, merge_upsert(stored, new, [key]))
        return changed

    def _load_orders(self, orders: DataFrame, lines: DataFrame) -> list[tuple[str, tuple[int, int, int]]]:
        items, old_items = self._newer("chosen_lines", lines, "id")
        headers, _ = self._newer("chosen_orders", orders, "order_id")
        new_items = materialize(facts.fact_order_items(silver.silver_order_items(items), self.users, self.products, self.accounts))
        changed_items = self._merge("fact_order_items", new_items, "order_item_id")
        touched = materialize(headers.select("order_id").unionByName(items.select("order_id"))
                              .unionByName(old_items.select("order_id")).distinct())
        of_touched = lambda df: df.join(touched, "order_id", "left_semi")
        all_headers = merge_upsert(self._stored("chosen_orders", headers), headers, ["order_id"])
        new_orders = materialize(facts.fact_orders(of_touched(all_headers), self.users,
                                                   of_touched(self._stored("fact_order_items", new_items))))
        changed_orders = self._merge("fact_orders", new_orders, "order_id")
        for name, rows, key in (("chosen_orders", headers, "order_id"), ("chosen_lines", items, "id")):
            if not rows.isEmpty() or not self.store.exists(name):
                self.store.replace(name, merge_upsert(self._stored(name, rows), rows, [key]))
        return [("fact_order_items", changed_items), ("fact_orders", changed_orders)]

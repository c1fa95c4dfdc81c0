"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd

LANDED = ("web_events", "shoppers", "catalog_products", "shop_orders", "order_lines",
          "stock_units", "fulfillment_centers", "purchase_links")


def duck_views(con, root: str) -> None:
    for name in LANDED:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.value // 1000)
    if isinstance(v, dt.date):
        return ("ts", pd.Timestamp(v).value // 1000)
    if isinstance(v, (decimal.Decimal, np.floating, float)):
        return ("num", float(v))
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, (np.bool_, bool)):
        return ("bool", bool(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-300) or abs(x - y) < 1e-12
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple(("~",) if v is None else (v[0], round(v[1], 6) if v[0] == "num" else v[1])
                 for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    pdf = rel.df()
    return list(pdf.columns), rows_of(pdf)


def assert_same_rows(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]],
                     rel: float = 1e-9) -> None:
    lcols, lrows = left
    rcols, rrows = right
    assert lcols == rcols, f"columns differ: {lcols} vs {rcols}"
    assert len(lrows) == len(rrows), f"row counts differ: {len(lrows)} vs {len(rrows)}"
    ls, rs = sorted(lrows, key=_sort_key), sorted(rrows, key=_sort_key)
    bad = [(a, b) for a, b in zip(ls, rs) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"

"""Comparison helpers shared by the tests."""

import math
import os

import duckdb

RETAIL = ("stores", "staffs", "brands", "categories", "products", "stocks", "customers", "purchases",
          "purchase_lines", "payments", "inbox_messages", "run_log")


def duck(folder):
    con = duckdb.connect()
    for t in RETAIL:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def canon(rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=lambda t: tuple(str(x) for x in t))


def assert_same(spark_rows, duck_rows_, cols, rel=1e-9):
    a, b = canon(spark_rows, cols), canon(duck_rows_, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)

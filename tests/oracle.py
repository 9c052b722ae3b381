"""Compare a Spark job with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from citycams.sources.landing import LANDED_TABLES


def duckdb_result(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (2, round(float(v), 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def _key(row):
    return tuple(_norm(v) for v in row)


def assert_matches_sql(df, sql: str, root: str, float_tol: float = 1e-6):
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck_rows = duckdb_result(sql, root)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_cols], (cols, spark_cols)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            nu, nv = _norm(u), _norm(v)
            if nu[0] == 2 and nv[0] == 2:
                assert abs(nu[1] - nv[1]) <= float_tol * max(1.0, abs(nv[1])), (x, y)
            else:
                assert nu == nv, (x, y)

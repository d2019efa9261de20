"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, root: str, sql: str, rel: float = 1e-6) -> None:
    cols, ref = duck_rows(root, sql)
    got_df = spark_df.select(*cols)
    got = [tuple(_norm(x) for x in r) for r in got_df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in ref]
    assert len(got) == len(exp), f"row count {len(got)} != reference {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), f"{c}: {a} != {b} in {g} vs {e}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {e}"

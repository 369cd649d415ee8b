"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb



def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, show: int = 5) -> tuple[int, int, list]:
    """(rows only in Spark, rows only in SQL, examples) — both zero when the results agree.

    The Spark result is compared on the columns the SQL names (free-text columns can be left out of the SQL).
    """
    names = [d[0] for d in con.execute(sql).description]
    if all(n in df.columns for n in names):
        df = df.select(*names)
    a, b = rows_of_spark(df), rows_of_sql(con, sql)
    only_a, only_b = a - b, b - a
    examples = [("spark", r) for r in list(only_a)[:show]] + [("sql", r) for r in list(only_b)[:show]]
    return sum(only_a.values()), sum(only_b.values()), examples

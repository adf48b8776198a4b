"""Compare a Spark result with the same result computed by SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 9)
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_same(df, con, sql: str) -> int:
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_sql(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    missing = d_rows - s_rows
    extra = s_rows - d_rows
    assert not missing and not extra, (
        f"only in SQL: {list(missing.items())[:5]} only in Spark: {list(extra.items())[:5]}")
    return sum(s_rows.values())

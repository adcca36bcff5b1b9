"""Compare a Spark result with a DuckDB reference query over the same tables."""

import math
import os

import duckdb

TABLES = ["shop_events", "log_lines", "report_targets", "check_keys"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def close(a, b, rel=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel=1e-6):
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    s = sorted(spark_rows, key=_key)
    d = sorted(duck_rows, key=_key)
    for x, y in zip(s, d):
        assert len(x) == len(y), (x, y)
        assert all(close(a, b, rel) for a, b in zip(x, y)), (x, y)

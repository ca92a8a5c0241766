"""Order-insensitive comparison of Spark results with results computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["method_metrics", "commits", "metric_export_lines", "defect_scores", "projects"]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda r: repr(r))


def assert_same_rows(spark_df, expected_cols, expected_rows, rel=1e-9):
    got_cols = spark_df.columns
    assert got_cols == list(expected_cols), f"columns {got_cols} != {list(expected_cols)}"
    got = _rows(tuple(r) for r in spark_df.collect())
    want = _rows(expected_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"


def run_sql(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def to_pandas_sorted(rows, cols) -> pd.DataFrame:
    return pd.DataFrame(_rows(rows), columns=cols)

"""Compare a Spark query with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from convlens.plans.sql import reference_sql

TABLES = ["ad_impressions", "ad_requests", "log_lines", "prediction_scores"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _same(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (datetime.date, pd.Timestamp)) or isinstance(b, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return str(a) == str(b)


def assert_matches(spark_df, data_dir: str, name: str, key: list[str] | None, tol: float = 1e-9, sql: str | None = None):
    """Rows of `spark_df` equal the reference SQL's, column by column, matched on `key`
    (or on all columns, sorted, when `key` is None)."""
    sql = sql or reference_sql(name)
    assert sql, f"no reference SQL for {name}"
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    cols = list(got.columns)
    order = key or cols
    got = got.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    want = want.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(got[c].tolist(), want[c].tolist())):
            if not _same(a, b, tol):
                bad.append((c, i, a, b))
                if len(bad) > 10:
                    break
    assert not bad, f"{name}: mismatches {bad[:10]}"

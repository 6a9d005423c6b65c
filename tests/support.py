"""Comparison of Spark results with DuckDB results over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

TABLES = ("depth_frames", "tick_metrics", "window_stats", "alert_log", "topic_records", "watchlist", "book_updates")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for c, t in zip(cols, types):
        q = '"' + c.replace('"', '""') + '"'
        exprs.append(f"epoch_us({q}) AS {q}" if t.startswith("TIMESTAMP") else q)
    out = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return cols, out


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    sel = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            sel.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            sel.append(F.col(f.name))
    rows = df.select(*sel).collect()
    return df.columns, [tuple(r) for r in rows]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.6g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in map(_norm, row))


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "item"):
        a = a.item()
    if hasattr(b, "item"):
        b = b.item()
    return a == b


def assert_same_rows(spark_df: DataFrame, con, sql: str, ordered: bool = False) -> int:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if not ordered:
        s_rows = sorted(s_rows, key=_sort_key)
        d_rows = sorted(d_rows, key=_sort_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        for c, x, y in zip(s_cols, a, b):
            assert same_value(x, y), (i, c, x, y, a, b)
    return len(s_rows)

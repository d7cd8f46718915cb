"""Helpers to compare a Spark result with a DuckDB statement."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os
from decimal import Decimal

TABLES = ("tick_samples", "index_samples", "sample_messages", "market_snapshots", "stat_changelog", "spike_notices")


def _micros(value: dt.datetime) -> int:
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc)
    return calendar.timegm(value.timetuple()) * 1_000_000 + value.microsecond


def canon(value):
    if isinstance(value, dt.datetime):
        return ("ts", _micros(value))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    return value


def close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def register_views(con, folder: str) -> None:
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.sql(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{path}')")


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(canon(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, [tuple(canon(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-12):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    idx = [s_cols.index(k) for k in key]
    s_map = {tuple(r[i] for i in idx): r for r in s_rows}
    d_map = {tuple(r[i] for i in idx): r for r in d_rows}
    assert len(s_map) == len(s_rows), "duplicate keys in Spark result"
    assert len(d_map) == len(d_rows), "duplicate keys in SQL result"
    missing = set(d_map) - set(s_map)
    extra = set(s_map) - set(d_map)
    assert not missing and not extra, (
        f"{len(missing)} missing e.g. {list(missing)[:3]}; {len(extra)} extra e.g. {list(extra)[:3]}"
    )
    bad = []
    for k, d in d_map.items():
        s = s_map[k]
        for c, a, b in zip(s_cols, s, d):
            if not close(a, b, rel, abs_tol):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
    return len(s_rows)

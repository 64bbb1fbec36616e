"""Compare a Spark result with a DuckDB result as row multisets."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    return value


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    columns = df.columns
    return columns, _rows([r.asDict(recursive=True) for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    records = [dict(zip(names, row)) for row in data]
    return _rows(records, columns)


def assert_same(df, con, sql, rel=1e-9):
    """Rows of ``df`` and of ``sql`` are equal as multisets (floats up to ``rel``)."""
    columns, left = spark_rows(df)
    right = duck_rows(con, sql, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} sql {len(right)}"
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        assert _close(a, b, rel), f"rows differ:\n spark {a}\n sql   {b}"

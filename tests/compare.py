"""Comparing a Spark result with an expected result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return normalise(tuple(r) for r in df.collect())


def duck_rows(con, sql):
    return normalise(con.execute(sql).fetchall())


def assert_same_bag(df, con, sql, columns=None):
    got_cols = df.columns
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = normalise(rel.fetchall())
    if columns is not None:
        assert got_cols == list(columns)
    assert got_cols == want_cols, (got_cols, want_cols)
    got = spark_rows(df)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")

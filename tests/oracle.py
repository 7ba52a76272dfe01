"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("bar_feed", "instruments", "trading_days", "universes", "forecasts",
          "detector_scores")


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.date, pd.Timestamp)):
        v = pd.Timestamp(v)
        return v.tz_convert(None) if v.tzinfo else v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, sql: str, root: str, key: list[str], rel: float = 1e-6,
                cols: list[str] | None = None) -> int:
    """Assert equal columns and rows (keyed), doubles within ``rel``."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = cols or list(got.columns)
    assert len(got) == len(want), (len(got), len(want))
    g = dict((tuple(_norm(r[c]) for c in key), r) for r in got.to_dict("records"))
    w = dict((tuple(_norm(r[c]) for c in key), r) for r in want.to_dict("records"))
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(w), sorted(set(g) ^ set(w), key=str)[:5]
    for k, grow in g.items():
        wrow = w[k]
        for c in cols:
            a, b = _norm(grow[c]), _norm(wrow[c])
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (k, c, a, b)
            elif isinstance(a, tuple) and isinstance(b, tuple):
                assert len(a) == len(b), (k, c)
                for x, y in zip(a, b):
                    if isinstance(x, float) and isinstance(y, float):
                        assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (k, c, a, b)
                    else:
                        assert x == y, (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)
    return len(got)

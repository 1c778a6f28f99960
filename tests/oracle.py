"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _iso(v) -> str:
    text = str(_norm(v))
    return text[:-9] if text.endswith(" 00:00:00") else text[:19]


def _close(a, b, rel=1e-9, abs_tol=1e-7) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return _iso(a) == _iso(b)
    return a == b


def assert_same(spark_df, data_root: str, sql: str, key: list[str], rel=1e-9, abs_tol=1e-7) -> int:
    """Rows equal by key, column by column; returns the row count."""
    got = spark_frame(spark_df)
    want = duckdb_frame(data_root, sql)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    def keyed(frame):
        out = {}
        for rec in frame.to_dict("records"):
            k = tuple(_iso(rec[c]) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = rec
        return out
    g, w = keyed(got), keyed(want)
    assert g.keys() == w.keys(), f"keys differ, e.g. {list(set(g) ^ set(w))[:5]}"
    bad = []
    for k in g:
        for c in got.columns:
            if not _close(g[k][c], w[k][c], rel, abs_tol):
                bad.append((k, c, g[k][c], w[k][c]))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
    return len(got)

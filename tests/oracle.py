"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["assets", "asset_prices", "insights", "insight_factors"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        else:
            s = s.astype(object).map(_plain)
        out[c] = s
    return out


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    return v


def _eq(a, b, tol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a))
    b_null = b is None or (isinstance(b, float) and math.isnan(b))
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_eq(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_eq(a[k], b[k], tol) for k in a)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same(spark_df, con, sql: str, tol: float = 1e-9, ordered: bool = False,
                max_report: int = 5) -> int:
    """Assert equal row multisets (or sequences when ordered); return the row count."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(con.execute(sql).fetchdf())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g_rows = [tuple(_plain(x) for x in r) for r in got.itertuples(index=False)]
    w_rows = [tuple(_plain(x) for x in r) for r in want.itertuples(index=False)]
    g_rows = [tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in r) for r in g_rows]
    w_rows = [tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in r) for r in w_rows]
    if not ordered:
        # Sort on non-float columns first (keys), which are exact in both engines.
        exact = [i for i, c in enumerate(got.columns)
                 if not pd.api.types.is_float_dtype(got[c]) and not pd.api.types.is_float_dtype(want[c])]
        key = (lambda r: _sort_key([r[i] for i in exact])) if exact else _sort_key
        g_rows.sort(key=key)
        w_rows.sort(key=key)
    bad = [(g, w) for g, w in zip(g_rows, w_rows)
           if not all(_eq(x, y, tol) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. " + "; ".join(
        f"got {g} want {w}" for g, w in bad[:max_report])
    return len(got)

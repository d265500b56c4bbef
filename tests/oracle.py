"""Comparison helpers: DuckDB over the same Parquet files, and frame equality with tolerance."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "series", "series_points", "text_files", "text_lines", "matrices", "matrix_cells", "rank_requests",
    "matrix_requests", "tile_deliveries", "orders", "events", "embeddings", "lineitem", "supplier", "part",
]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s)
    return out


def _eq(a, b, rel, abs_):
    if a is None or (isinstance(a, float) and math.isnan(a) and not isinstance(b, float)):
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA
    if pd.isna(a) and pd.isna(b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isnan(a) == math.isnan(b)
        return True
    if pd.isna(a) or pd.isna(b):
        return False
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key, rel=1e-9, abs_=1e-9):
    actual, expected = _norm(actual), _norm(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"rows {len(actual)} != {len(expected)}"
    if key:
        a = actual.sort_values(list(key), kind="mergesort").reset_index(drop=True)
        e = expected.sort_values(list(key), kind="mergesort").reset_index(drop=True)
    else:
        a, e = actual.reset_index(drop=True), expected.reset_index(drop=True)
    bad = []
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if not _eq(x, y, rel, abs_):
                bad.append((c, i, x, y))
                if len(bad) > 5:
                    break
    assert not bad, f"mismatches (column, row, actual, expected): {bad}"

"""Compare a Spark result with reference SQL run in DuckDB over the same files."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["demand_daily", "store_master", "sku_catalog", "forecasts", "model_runs"]


def run_sql(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same(spark_df, sql: str, root: str, keys: list[str], rtol: float = 1e-9, atol: float = 1e-9):
    """Same rows, columns and values (doubles within tolerance), order ignored."""
    got = _normalize(spark_df.toPandas())
    want = _normalize(run_sql(sql, root))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: got {len(got)}, want {len(want)}"
    got = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
    want = want.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(w):
            gv = pd.to_numeric(g, errors="coerce").to_numpy(dtype=float)
            wv = pd.to_numeric(w, errors="coerce").to_numpy(dtype=float)
            assert np.array_equal(np.isnan(gv), np.isnan(wv)), f"null mismatch in {c}"
            ok = np.isclose(gv, wv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: first diff at {np.argmin(ok)}: {gv[~ok][:3]} vs {wv[~ok][:3]}"
        else:
            gl = [None if pd.isna(x) else x for x in g.tolist()]
            wl = [None if pd.isna(x) else x for x in w.tolist()]
            if gl != wl:
                bad = [i for i, (a, b) in enumerate(zip(gl, wl)) if a != b][:3]
                raise AssertionError(f"{c}: {[(gl[i], wl[i]) for i in bad]}")

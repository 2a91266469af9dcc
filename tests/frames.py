"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def frames_equal(spark_df: pd.DataFrame, expected: pd.DataFrame) -> tuple[bool, str]:
    """Equal as bags of rows, floats at 6 places, NaN as NULL, columns by name."""
    if list(spark_df.columns) != list(expected.columns):
        return False, f"columns {list(spark_df.columns)} != {list(expected.columns)}"
    cols = list(expected.columns)
    for c in cols:
        for frame in (spark_df, expected):
            if str(frame[c].dtype).startswith("datetime64") or frame[c].dtype == object:
                frame[c] = frame[c].map(lambda x: pd.Timestamp(x).date() if type(x).__name__ == "Timestamp" and pd.Timestamp(x) == pd.Timestamp(x).normalize() and c in ("trade_date", "year_start", "landed_day", "run_day") else x)
    a, b = _rows(spark_df, cols), _rows(expected, cols)
    if len(a) != len(b):
        return False, f"{len(a)} rows != {len(b)} expected"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: {x} != {y}"
    return True, "ok"

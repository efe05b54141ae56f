"""Comparing a Spark result with an independent DuckDB statement of it."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["scada_readings", "csv_exports", "turbines", "sites", "forecast_requests", "forecast_responses",
          "base_models", "train_samples", "monthly_energy"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.floating):
        return _norm(float(v))
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (datetime.date, pd.Timestamp, np.datetime64)):
        ts = pd.Timestamp(v)
        if pd.isna(ts):
            return None
        return ts.tz_localize(None).to_pydatetime() if ts.tzinfo else ts.to_pydatetime()
    return v


def _close(a, b, rtol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=1e-6)
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v.item() if hasattr(v, "item") and not isinstance(v, np.ndarray)
                               else v) for v in rec))
    return out


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rtol: float = 1e-6) -> None:
    """Same multiset of rows (columns matched by name, floats within rtol)."""
    columns = list(spark_pdf.columns)
    assert sorted(columns) == sorted(duck_pdf.columns), (columns, list(duck_pdf.columns))
    a = rows_of(spark_pdf, columns)
    b = rows_of(duck_pdf, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"

    def key(row):
        return tuple((x is None, str(x)) for x in row)

    a.sort(key=key)
    b.sort(key=key)
    for x, y in zip(a, b):
        assert _close(x, y, rtol), f"row differs:\n spark  {x}\n duckdb {y}"
